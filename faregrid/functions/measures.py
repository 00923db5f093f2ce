"""Per-trip durations and ratios used by the earnings, price and speed reports.

Ratios divide doubles with ``try_divide`` so a zero divisor gives NULL rather
than failing the job under ANSI mode; the reports' guards exclude such rows
before they are aggregated anyway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600.0
MIN_TIMED_SECONDS = 60


def trip_seconds(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> Column:
    """Whole seconds from pickup to dropoff (timestamps are already whole seconds).

    The difference of two wall-clock times is the same in every session time zone.
    """
    return (F.col(dropoff) - F.col(pickup)).cast("interval second").cast("long")


def is_timed(min_seconds: int = MIN_TIMED_SECONDS) -> Column:
    """A trip whose dropoff follows its pickup by at least ``min_seconds`` (1 or more)."""
    return trip_seconds() >= F.lit(min_seconds)


def _hours() -> Column:
    return F.try_divide(trip_seconds().cast("double"), F.lit(SECONDS_PER_HOUR))


def revenue_per_hour(amount: str = "total_amount") -> Column:
    """Charged amount divided by the trip's length in hours."""
    return F.try_divide(F.col(amount).cast("double"), _hours())


def speed_mph() -> Column:
    """Miles on the meter divided by the trip's length in hours."""
    return F.try_divide(F.col("trip_distance").cast("double"), _hours())


def fare_per_mile() -> Column:
    """Metered fare divided by miles on the meter."""
    return F.try_divide(F.col("fare_amount").cast("double"), F.col("trip_distance").cast("double"))


def duration_minutes() -> Column:
    """Whole seconds from pickup to dropoff, in minutes."""
    return F.try_divide(trip_seconds().cast("double"), F.lit(60.0))
