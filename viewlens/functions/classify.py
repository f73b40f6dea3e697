"""Classifiers for sessions and viewers.

Range bands are inclusive at both ends and the first matching band wins.  All
tables are parameters; the defaults below are the service's standard ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (low, high, label); any other age, NULL and unmatched users fall
# into the default band.
AGE_BANDS = [
    (0, 17, "<18"),
    (18, 25, "18-25"),
    (26, 35, "26-35"),
    (36, 45, "36-45"),
    (46, 60, "46-60"),
]
AGE_DEFAULT = "60+"
AGE_ORDER = ["<18", "18-25", "26-35", "36-45", "46-60", "60+"]

# Parts of the day by local hour: (low, high, label).  Labels keep their
# inner runs of spaces (2, 5, 2, 2 and 4) so they line up in reports.
TIME_BANDS = [
    (1, 5, "Dead hours  01-05"),
    (6, 11, "Morning     06-11"),
    (12, 19, "Prime time  12-19"),
    (20, 23, "Late night  20-23"),
]
TIME_DEFAULT = "Midnight    00"

# Genre of a channel by its exact, case-sensitive name.
GENRES = {
    "Sport / Events": ["Supersport Live Events", "SuperSport Blitz", "ICC Cricket World Cup 2011", "DStv Events 1"],
    "Kids": ["Cartoon Network", "Boomerang"],
    "Music / Youth": ["Trace TV", "Channel O", "Vuzu"],
    "Entertainment / News": ["CNN", "E! Entertainment", "M-Net", "Africa Magic", "SawSee"],
}
GENRE_DEFAULT = "Other"
GENRE_ORDER = ["Sport / Events", "Kids", "Music / Youth", "Entertainment / News", "Other"]

WEEKEND_DAYS = ["Saturday", "Sunday"]

# Engagement tiers by number of sessions.
TIER_HIGH_FROM = 10
TIER_MEDIUM_FROM = 3
TIER_ORDER = ["High", "Medium", "Low"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_band(value, bands: Sequence[tuple[int, int, str]], default: str) -> Column:
    """Label of the first inclusive band containing ``value``, else ``default``."""
    value = _col(value)
    expr = None
    for low, high, label in bands:
        cond = value.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def age_group(age, bands=AGE_BANDS, default: str = AGE_DEFAULT) -> Column:
    return range_band(age, bands, default)


def time_band(hour, bands=TIME_BANDS, default: str = TIME_DEFAULT) -> Column:
    return range_band(hour, bands, default)


def genre(channel, mapping: Mapping[str, Sequence[str]] = GENRES, default: str = GENRE_DEFAULT) -> Column:
    """Genre by exact channel name; NULL and unlisted names get ``default``."""
    channel = _col(channel)
    expr = None
    for label, names in mapping.items():
        cond = channel.isin(list(names))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def day_type(day, weekend: Sequence[str] = WEEKEND_DAYS) -> Column:
    return F.when(_col(day).isin(list(weekend)), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def segment(value, match: str = "indian_asian", label: str = "Indian / Asian", rest: str = "All other") -> Column:
    """One value against the rest; NULL belongs to the rest."""
    return F.when(_col(value) == match, F.lit(label)).otherwise(F.lit(rest))


def engagement_tier(sessions, high: int = TIER_HIGH_FROM, medium: int = TIER_MEDIUM_FROM) -> Column:
    n = _col(sessions)
    return F.when(n >= high, F.lit("High")).when(n >= medium, F.lit("Medium")).otherwise(F.lit("Low"))


def present(c) -> Column:
    """Neither NULL nor the empty string (no trimming)."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def ordinal(value, labels: Sequence[str]) -> Column:
    """Sort key following ``labels``; unlisted values tie for last."""
    value = _col(value)
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(value == label, F.lit(i)) if expr is None else expr.when(value == label, F.lit(i))
    return expr.otherwise(F.lit(len(labels)))
