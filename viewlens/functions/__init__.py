"""Column functions: duration parsing, local calendar, classifiers, exact rounding."""
