"""Runnable streaming jobs over a landing folder of trip files.

Each job processes every file present in the landing folder
(``trigger(availableNow=True)``), keeping its checkpoint and outputs under a
fresh folder of the session's ``spark.checkpoint.dir``, and returns its final
result read back.  Run with ``available_now=False`` in the library functions
to keep a stream running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.plans.jobs import zone_dimension
from faregrid.sources.fleets import FLEET_SCHEMAS, FLEETS
from faregrid.sources.tables import read_fact, work_dir
from faregrid.streaming import aggregates, ingest, load


def stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed trip file into a fresh fact table by streaming; the table read back."""
    root = work_dir(spark, "stream_load")
    fact_path = f"{root}/fact_trips"
    q = load.stream_load(spark, source_dir, fact_path, f"{root}/staging", f"{root}/checkpoint")
    q.awaitTermination()
    return read_fact(spark, fact_path)


def stream_ingest_fleet_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every landed file once per fleet by streaming; records staged per fleet."""
    root = work_dir(spark, "stream_ingest")
    queries = ingest.stream_ingest_fleet_files(spark, source_dir, f"{root}/staging", f"{root}/checkpoint")
    for q in queries.values():
        q.awaitTermination()
    out = None
    for fleet in FLEETS:
        staged = spark.read.schema(FLEET_SCHEMAS[fleet]).parquet(f"{root}/staging/{fleet}")
        part = staged.agg(F.count(F.lit(1)).alias("rows_staged")).select(F.lit(fleet).alias("fleet"), "rows_staged")
        out = part if out is None else out.unionByName(part)
    return out


def stream_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running trips and revenue per pickup day and fleet over all landed records."""
    root = work_dir(spark, "stream_revenue_by_day")
    q = aggregates.stream_revenue_by_day(spark, source_dir, f"{root}/result", f"{root}/checkpoint")
    q.awaitTermination()
    return aggregates.latest_rows(spark, f"{root}/result", aggregates.REVENUE_BY_DAY_KEYS).orderBy(
        "trip_date", "taxi_type"
    )


def stream_hourly_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running pickups per clock hour and pickup borough over all landed records."""
    root = work_dir(spark, "stream_hourly_pickups")
    zones = zone_dimension(spark, source_dir)
    q = aggregates.stream_hourly_pickups(spark, source_dir, zones, f"{root}/result", f"{root}/checkpoint")
    q.awaitTermination()
    return aggregates.latest_rows(spark, f"{root}/result", aggregates.HOURLY_PICKUP_KEYS).orderBy(
        "hour_start", "pickup_borough"
    )


def stream_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Graded rule counts over all landed records: the last batch's snapshot."""
    root = work_dir(spark, "stream_quality")
    q = aggregates.stream_quality(spark, source_dir, f"{root}/log", f"{root}/checkpoint")
    q.awaitTermination()
    return aggregates.latest_snapshot(spark, f"{root}/log").orderBy("check_name")
