"""Calendar parts of wall-clock (zone-less) timestamps.

All trip timestamps are ``timestamp_ntz``.  The helpers below work on the
wall-clock fields directly, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _floor_to_micros_sql(col: str, unit_micros: int) -> str:
    # Microseconds since the wall-clock epoch, floored to the unit: pure integer
    # arithmetic on timestamp_ntz, so no time zone is ever consulted.
    since = f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {col})"
    return f"timestampadd(MICROSECOND, -pmod({since}, {unit_micros}), {col})"


def truncate_to_second_sql(col: str) -> str:
    """``truncate_to_second`` as a SQL expression over column ``col``."""
    return _floor_to_micros_sql(col, 1_000_000)


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second from a ``timestamp_ntz``."""
    return F.expr(truncate_to_second_sql(ts)) if isinstance(ts, str) else _floor(ts, 1_000_000)


def hour_start(ts: Column | str) -> Column:
    """The ``timestamp_ntz`` cut down to its clock hour."""
    return F.expr(_floor_to_micros_sql(ts, 3_600_000_000)) if isinstance(ts, str) else _floor(ts, 3_600_000_000)


def _floor(ts: Column, unit_micros: int) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(since, F.lit(unit_micros)), ts)


def day_of_week(ts: Column | str) -> Column:
    """Day of the week numbered Monday = 1 to Sunday = 7."""
    return F.weekday(_col(ts)) + F.lit(1)


def week_start_sunday(ts: Column | str) -> Column:
    """The Sunday on or before the date of ``ts`` (weeks start on Sunday)."""
    d = F.to_date(_col(ts))
    # dayofweek numbers Sunday = 1, so Sunday is reached by stepping back dayofweek - 1 days.
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def month_start(ts: Column | str) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def trip_month(ts: Column | str) -> Column:
    """Year and month as one integer, e.g. 202401."""
    ts = _col(ts)
    return F.year(ts) * F.lit(100) + F.month(ts)
