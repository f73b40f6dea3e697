"""Normalised forms of free text used to match spellings.

White space means the Unicode White_Space characters (tabs, line breaks,
spaces, no-break spaces and the other space separators).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as a character class valid in both Java and
# RE2 regular expressions.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Where a text isn't tidy yet: white space at its ends, in a run, or other than a plain space.
UNTIDY = rf"^{WHITE_SPACE}|{WHITE_SPACE}$|{WHITE_SPACE}{{2}}|{WHITE_SPACE.replace(' ', '')}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(value) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(value), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def single_spaced(value) -> Column:
    """Trim, and collapse inner white-space runs to one space.  Most texts are tidy, and these are only looked at once."""
    return F.when(_col(value).rlike(UNTIDY), F.regexp_replace(strip_space(value), f"{WHITE_SPACE}+", " ")).otherwise(_col(value))


def name_key(value) -> Column:
    """Trim, collapse inner white-space runs to one space, and lower-case."""
    return F.lower(single_spaced(value))


def value_key(value) -> Column:
    """Trim and lower-case; NULL for missing, empty or the text 'none'."""
    v = F.lower(strip_space(value))
    return F.when(v.isNull() | v.isin("", "none"), F.lit(None).cast("string")).otherwise(v)


def sql_strip_space(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def sql_single_spaced(expr: str) -> str:
    return f"regexp_replace({sql_strip_space(expr)}, '{WHITE_SPACE}+', ' ', 'g')"


def sql_name_key(expr: str) -> str:
    return f"lower({sql_single_spaced(expr)})"


def sql_value_key(expr: str) -> str:
    v = f"lower({sql_strip_space(expr)})"
    return f"(CASE WHEN {v} IS NULL OR {v} IN ('', 'none') THEN NULL ELSE {v} END)"
