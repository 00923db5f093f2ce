"""Fleet metrics over windows of pickup days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.conform import day_range
from faregrid.sources.tables import append_table

# Columns of the metrics summary table.
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("computed_at", T.DateType(), True),
        T.StructField("window_start", T.DateType(), True),
        T.StructField("window_end", T.DateType(), True),
        T.StructField("taxi_type", T.StringType(), True),
        T.StructField("trips_count", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_trip_amount", T.DoubleType(), True),
    ]
)

DEFAULT_WINDOW_DAYS = 7


def latest_loaded_date(fact: DataFrame) -> dt.date | None:
    """The latest pickup date in the fact table, None when it is empty."""
    return fact.agg(F.max("pickup_date")).first()[0]


def latest_source_date(raw: DataFrame, since: dt.date | None = None) -> dt.date | None:
    """The latest pickup date among all raw records, None when there are none.

    Records from ``since`` on are looked at first: that filter reaches the scan
    and skips older row groups.  Only if there are none, all are read.
    """
    newer = [] if since is None else [raw.where(day_range("pickup_datetime", since))]
    for records in (*newer, raw):
        latest = records.agg(F.max("pickup_datetime")).first()[0]
        if latest is not None:
            return latest.date()
    return None


def window_metrics(
    fact: DataFrame,
    raw: DataFrame,
    n_days: int = DEFAULT_WINDOW_DAYS,
    computed_at: dt.date | None = None,
) -> DataFrame:
    """Per fleet trips, revenue and mean charge in the window that starts at the latest loaded day.

    window_start = latest fact pickup date; window_end = the earlier of
    window_start + n_days and the latest raw pickup date.  The two bounds are
    scalars, read once and applied as literal filters, so the scan of a stored
    fact table is pruned to the window's partitions.  No rows when either
    table is empty.  ``n_days=0`` gives a window of the latest loaded day alone.
    """
    if n_days < 0:
        raise ValueError("n_days must not be negative")
    spark = fact.sparkSession
    start = latest_loaded_date(fact)
    source_end = latest_source_date(raw, start)
    if start is None or source_end is None:
        return spark.createDataFrame([], METRICS_SCHEMA)
    end = min(start + dt.timedelta(days=n_days), source_end)
    computed_at = computed_at or dt.datetime.now(dt.timezone.utc).date()
    rows = fact.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
    return (
        rows.groupBy("taxi_type")
        .agg(
            F.count(F.lit(1)).alias("trips_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_trip_amount"),
        )
        .select(
            F.lit(computed_at).alias("computed_at"),
            F.lit(start).alias("window_start"),
            F.lit(end).alias("window_end"),
            "taxi_type", "trips_count", "total_revenue", "avg_trip_amount",
        )
    )


def append_metrics(rows: DataFrame, summary_path: str) -> None:
    """Append metric rows to the metrics summary table."""
    append_table(rows.select(*METRICS_SCHEMA.fieldNames()), summary_path)


def trailing_window_metrics(fact: DataFrame, n_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per fleet and pickup day: trips and revenue over the n calendar days ending that day.

    Trips are first reduced to one row per fleet and day; the range window then
    runs over those daily rows (calendar days, so gaps count as zero), never
    over trips.
    """
    daily = fact.groupBy("taxi_type", "pickup_date").agg(
        F.count(F.lit(1)).alias("day_trips"), F.sum("total_amount").alias("day_revenue")
    )
    w = (
        Window.partitionBy("taxi_type")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-(n_days - 1), 0)
    )
    out = daily.select(
        "taxi_type",
        "pickup_date",
        F.sum("day_trips").over(w).cast("bigint").alias("trips_count"),
        F.sum("day_revenue").over(w).alias("total_revenue"),
    )
    return out.withColumn("avg_trip_amount", F.col("total_revenue") / F.col("trips_count"))
