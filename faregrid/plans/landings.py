"""Reports on when trip records landed, and what their lateness costs.

They read the landing log: one row per record with its file, the month the
file covers, the moment it landed, its pickup time and its charge.  Each
report first reduces the records to a few rows per landing, day and fleet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.operators.conform import FACT_FLOOR, fact_rows
from faregrid.operators.rules import DEFAULT_RULES
from faregrid.plans import jobs
from faregrid.sources.fleets import FLEETS, table_path
from faregrid.sources.tables import replace_table, work_dir


def landed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing log with each record's pickup date and its charge (missing counts as 0)."""
    return spark.read.parquet(table_path(source_dir, "landed_trips")).select(
        "file_name",
        "taxi_type",
        "file_month",
        "landed_at",
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.coalesce(F.nanvl("total_amount", F.lit(0.0)), F.lit(0.0)).alias("revenue"),
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: records picked up before the file's month, and the days a repair would reload."""
    late = F.col("pickup_date") < F.col("file_month")
    repaired = F.when(late & (F.col("pickup_date") >= F.lit(FACT_FLOOR)), F.col("pickup_date"))
    return (
        landed_trips(spark, source_dir)
        .groupBy("file_name", "taxi_type")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(late).alias("late_records"),
            F.count_distinct(repaired).alias("repair_days"),
        )
        .selectExpr(
            "file_name", "taxi_type", "total_records", "late_records", "late_records / total_records AS late_share", "repair_days"
        )
    )


def daily_landings(spark: SparkSession, source_dir: str, floor: dt.date = FACT_FLOOR) -> DataFrame:
    """Trips and revenue per landing, fleet and pickup day from ``floor`` on."""
    return (
        landed_trips(spark, source_dir)
        .where(F.col("pickup_date") >= F.lit(floor))
        .groupBy("landed_at", "taxi_type", "pickup_date", F.trunc("pickup_date", "month").alias("trip_month"))
        .agg(F.count("*").alias("trips"), F.sum("revenue").alias("revenue"))
    )


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each landing changes the trips and revenue reported for a month and fleet."""
    to_date = Window.partitionBy("trip_month", "taxi_type").orderBy("landed_at")
    return (
        daily_landings(spark, source_dir)
        .groupBy("trip_month", "taxi_type", "landed_at")
        .agg(F.sum("trips").alias("trips_added"), F.sum("revenue").alias("revenue_added"))
        .withColumn("trips_to_date", F.sum("trips_added").over(to_date))
        .withColumn("revenue_to_date", F.sum("revenue_added").over(to_date))
    )


def watermark_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per month and fleet that landed after the daily load had passed their day."""
    daily = daily_landings(spark, source_dir)
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)  # one row per landing
    passed = daily.groupBy("landed_at").agg(F.max("pickup_date").alias("last")).select(
        F.col("landed_at").alias("landing"), F.max("last").over(earlier).alias("passed")
    )
    lost = F.coalesce(F.col("pickup_date") <= F.col("passed"), F.lit(False))
    return (
        daily.join(passed, F.col("landed_at") == F.col("landing"))
        .groupBy("trip_month", "taxi_type")
        .agg(
            F.sum("trips").alias("landed_trips"),
            F.sum(F.when(lost, 0).otherwise(F.col("trips"))).alias("loaded_trips"),
            F.sum(F.when(lost, F.col("trips")).otherwise(0)).alias("lost_trips"),
            F.sum(F.when(lost, F.col("revenue")).otherwise(0.0)).alias("lost_revenue"),
        )
    )


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every longest stretch of days without trips of a fleet, from the fact floor to the latest day."""
    days = jobs.fact(spark, source_dir).select("taxi_type", "pickup_date").distinct()
    fleets = F.explode(F.array(*map(F.lit, FLEETS))).alias("taxi_type")
    ends = (
        days.agg(F.max("pickup_date").alias("last"))
        .where("last IS NOT NULL")
        .select(fleets, F.array(F.lit(FACT_FLOOR - dt.timedelta(days=1)), F.date_add("last", 1)).alias("ends"))
        .select("taxi_type", F.explode("ends").alias("pickup_date"))
    )
    following = F.lead("pickup_date").over(Window.partitionBy("taxi_type").orderBy("pickup_date"))
    return (
        days.unionByName(ends)
        .withColumn("following", following)
        .select(
            "taxi_type",
            F.date_add("pickup_date", 1).alias("gap_start"),
            F.date_sub("following", 1).alias("gap_end"),
            (F.datediff("following", "pickup_date") - 1).cast("long").alias("gap_days"),
        )
        .where("gap_days > 0")
    )


def split_by_rules(fact: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write the rows that break a quality rule, with ``failed_rules``, and the others; both tables are replaced."""
    names = ", ".join(f"IF({condition}, '{name}', NULL)" for name, condition in DEFAULT_RULES.items())
    judged = fact.withColumn("failed_rules", F.expr(f"array_compact(array({names}))"))
    replace_table(judged.where("size(failed_rules) > 0"), quarantine_path)
    replace_table(judged.where("size(failed_rules) = 0").drop("failed_rules"), clean_path)


def quarantine_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows that break a quality rule, with the names of the rules."""
    path = work_dir(spark, "quarantine")
    split_by_rules(fact_rows(jobs.raw_trips(spark, source_dir)), f"{path}/quarantined", f"{path}/clean")
    return spark.read.parquet(f"{path}/quarantined")
