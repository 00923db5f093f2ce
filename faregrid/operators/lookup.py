"""Zone lookups: the fact table's location ids resolved to zone names and boroughs.

Spark chooses the join by the size of the dimension's file: the usual small one
is broadcast to the scan tasks, a large one is shuffled.  A left join with unique keys keeps every trip exactly once,
and ids the dimension does not know resolve to ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_zone_attrs(
    trips: DataFrame,
    zones: DataFrame,
    id_col: str,
    attrs: dict[str, str],
) -> DataFrame:
    """Add dimension attributes for ``id_col``: ``attrs`` maps new column -> zone column.

    Missing ids (and ids absent from ``zones``) give ''.
    """
    key = f"__zone_key_{id_col}"
    side = zones.select(
        F.col("location_id").alias(key), *[F.col(src).alias(dst) for dst, src in attrs.items()]
    )
    joined = trips.join(side, trips[id_col] == side[key], "left").drop(key)
    return joined.withColumns({dst: F.coalesce(F.col(dst), F.lit("")) for dst in attrs})


def with_pickup_zone(
    trips: DataFrame, zones: DataFrame, attrs: Sequence[str] = ("zone", "borough")
) -> DataFrame:
    """Add ``pickup_zone`` and/or ``pickup_borough`` for ``pickup_location_id``."""
    return with_zone_attrs(
        trips, zones, "pickup_location_id", {f"pickup_{a}": a for a in attrs}
    )


def with_both_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone names and boroughs."""
    out = with_zone_attrs(
        trips, zones, "pickup_location_id",
        {"pickup_zone": "zone", "pickup_borough": "borough"},
    )
    return with_zone_attrs(
        out, zones, "dropoff_location_id",
        {"dropoff_zone": "zone", "dropoff_borough": "borough"},
    )
