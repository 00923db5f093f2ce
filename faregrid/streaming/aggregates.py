"""Running aggregates kept current as trip records land.

No watermark is used: late records must still update the day or hour they
belong to, however late they arrive.  The state is one row per key (a day and
fleet, or an hour and borough), so it grows with the calendar, not with the
number of trips.

The keyed aggregates run in update mode: each batch writes only the keys it
changed, with their new totals, as its own partition (``batch_id``),
replacing only that partition, so a retried batch is written once and a batch
writes in proportion to what it touched.  ``latest_rows`` reads each key's
newest row.  The quality stream logs a full graded snapshot per batch, read
with ``latest_snapshot``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregrid.functions.time import hour_start
from faregrid.operators.conform import FACT_FLOOR, fact_rows
from faregrid.operators.rules import DEFAULT_RULES, FAIL_THRESHOLD, graded_rules, rule_counts
from faregrid.plans.quality import LOG_SCHEMA, utc_now
from faregrid.operators.conform import ntz_literal
from faregrid.streaming.landing import raw_stream


def _write_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def revenue_by_day_stream(raw: DataFrame, floor: dt.date = FACT_FLOOR) -> DataFrame:
    """Streaming trips and revenue per pickup day and fleet."""
    return fact_rows(raw, floor).groupBy(
        F.col("pickup_date").alias("trip_date"), "taxi_type"
    ).agg(
        F.count(F.lit(1)).alias("trips_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tips"),
    )


def stream_revenue_by_day(
    spark: SparkSession, landing_dir: str, result_path: str, checkpoint: str,
    floor: dt.date = FACT_FLOOR, available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day, per-fleet trips and revenue in ``result_path`` current."""
    agg = revenue_by_day_stream(raw_stream(spark, landing_dir), floor)
    return _start(agg, _write_snapshot(result_path), checkpoint, "update", available_now)


def hourly_pickups_stream(raw: DataFrame, zones: DataFrame, floor: dt.date = FACT_FLOOR) -> DataFrame:
    """Streaming pickups per clock hour and pickup borough (a stream-static lookup)."""
    dim = zones.select(F.col("location_id").alias("__zid"), F.col("borough").alias("__borough"))
    rows = fact_rows(raw, floor)
    joined = rows.join(dim, rows["pickup_location_id"] == dim["__zid"], "left")
    return joined.groupBy(
        hour_start("pickup_datetime").alias("hour_start"),
        F.coalesce(F.col("__borough"), F.lit("")).alias("pickup_borough"),
    ).agg(F.count(F.lit(1)).alias("pickups"))


def stream_hourly_pickups(
    spark: SparkSession, landing_dir: str, zones: DataFrame, result_path: str, checkpoint: str,
    floor: dt.date = FACT_FLOOR, available_now: bool = True,
) -> StreamingQuery:
    """Keep pickups per hour and borough in ``result_path`` current."""
    agg = hourly_pickups_stream(raw_stream(spark, landing_dir), zones, floor)
    return _start(agg, _write_snapshot(result_path), checkpoint, "update", available_now)


def stream_quality(
    spark: SparkSession, landing_dir: str, log_path: str, checkpoint: str,
    rules=DEFAULT_RULES, fail_threshold: float = FAIL_THRESHOLD,
    floor: dt.date = FACT_FLOOR, available_now: bool = True,
) -> StreamingQuery:
    """Cumulative rule-failure counts over the landing records, one graded snapshot per batch.

    Snapshots go to ``log_path`` partitioned by batch id; a retried batch
    replaces its own partition, so each batch is logged once.
    """
    counts = rule_counts(fact_rows(raw_stream(spark, landing_dir), floor), rules)

    def log_snapshot(batch: DataFrame, batch_id: int) -> None:
        graded = graded_rules(batch, rules, threshold=fail_threshold)
        rows = graded.select(ntz_literal(utc_now()).alias("checked_at"), *graded.columns)
        _write_snapshot(log_path)(rows.select(*LOG_SCHEMA.fieldNames()), batch_id)

    return _start(counts, log_snapshot, checkpoint, "complete", available_now)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the newest batch that changed it: the current result."""
    updates = spark.read.parquet(path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__latest")
    )
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])


# Keys of the running aggregates' results.
REVENUE_BY_DAY_KEYS = ["trip_date", "taxi_type"]
HOURLY_PICKUP_KEYS = ["hour_start", "pickup_borough"]


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot written by the last completed batch."""
    snapshots = spark.read.parquet(path)
    last = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).drop("batch_id")
