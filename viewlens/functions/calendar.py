"""Local-time calendar fields.

Stored times are zone-less UTC wall-clock values.  Local time is a fixed
offset from UTC (South Africa has no daylight saving), so shifting is a plain
interval addition on ``TIMESTAMP_NTZ`` and does not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET_MINUTES = 120  # UTC+02:00

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names, January first.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Shift a UTC wall-clock time to local wall-clock time."""
    return _col(ts) + F.expr(f"INTERVAL '{int(offset_minutes)}' MINUTE")


def calendar_columns(local_ts) -> dict[str, Column]:
    """Hour, month number, weekday name, month name, date and ISO week of a local time."""
    ts = _col(local_ts)
    # Names are looked up by number, which is much cheaper than formatting
    # each timestamp; ``weekday`` counts from Monday = 0.
    return {
        "local_hour": F.hour(ts).cast("int"),
        "month_num": F.month(ts).cast("int"),
        "day_of_week": F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(ts)),
        "month_name": F.get(F.array(*[F.lit(m) for m in MONTHS]), F.month(ts) - 1),
        "view_date": F.to_date(ts),
        "week_num": F.weekofyear(ts).cast("int"),
    }


def week_start(date) -> Column:
    """The Monday on or before a date (start of its ISO week)."""
    return F.date_trunc("week", _col(date)).cast("date")


def month_start(date) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date), "month")


def weekday_order(day) -> Column:
    """Sort key putting Monday first and Sunday last; other values last."""
    day = _col(day)
    expr = F.when(day == WEEKDAYS[0], F.lit(1))
    for i, name in enumerate(WEEKDAYS[1:], start=2):
        expr = expr.when(day == name, F.lit(i))
    return expr.otherwise(F.lit(8))
