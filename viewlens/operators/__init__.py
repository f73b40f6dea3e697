"""DataFrame operators: cleaning, enrichment, shared measures and reports."""
