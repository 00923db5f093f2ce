"""The scheduled jobs as one lasting sequence: load, check and measure every source day in turn.

The daily load, the quality checks and the window metrics share three tables
that outlive a run.  A run does what the jobs would do if they ran one day at a
time, but for all pending days together: it loads them in ascending order, then
logs for each day the checks of the table as it stood after that day's load.
Only the days not logged yet are counted; what came before is in the log.

The log and the metrics are partitioned by day and replaced day by day.  A
stopped run can leave loaded days without a log entry, and the next run starts
with those; no day is ever logged twice.

A day that is reloaded later keeps its log entry, and so do the days after it:
check the present table with ``quality.hourly_quality_run``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.conform import FACT_FLOOR, ntz_literal
from faregrid.operators.rules import DEFAULT_RULES, graded_rules, rule_counts
from faregrid.plans import loading
from faregrid.plans.metrics import DEFAULT_WINDOW_DAYS, METRICS_SCHEMA, latest_source_date
from faregrid.plans.quality import FRESHNESS_CHECK, LOG_SCHEMA, utc_now
from faregrid.sources.tables import read_fact, read_table, replace_partitions

DAY_LOG_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("loaded_date", T.DateType(), True)])


def first_missing(fact: DataFrame, table: DataFrame, day_col: str) -> dt.date | None:
    """The earliest loaded day that ``table`` has no rows for."""
    done = table.select(F.col(day_col).alias("pickup_date")).distinct()
    return fact.select("pickup_date").distinct().join(done, "pickup_date", "left_anti").agg(F.min("pickup_date")).first()[0]


def day_checks(fact: DataFrame, log: DataFrame, since: dt.date, source_end: dt.date, checked_at: dt.datetime) -> DataFrame:
    """Log rows of every loaded day from ``since`` on, each judging all rows up to that day.

    Counts of earlier days come from the log of the last day before ``since``.
    """
    previous = log.where(F.col("loaded_date") < F.lit(since)).where(F.col("check_name") != FRESHNESS_CHECK)
    last = previous.agg(F.max("loaded_date")).first()[0]
    before = previous.where(F.col("loaded_date") == F.lit(last)).collect() if last else []  # one row per rule
    known = {row["check_name"]: row["failed_rows"] for row in before} | {"total_rows": before[0]["total_rows"] if before else 0}
    counts = rule_counts(fact.where(F.col("pickup_date") >= F.lit(since)), keys=["pickup_date"])
    so_far = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    names = ["total_rows", *DEFAULT_RULES]
    summed = counts.select("pickup_date", *((F.sum(n).over(so_far) + F.lit(known.get(n, 0))).alias(n) for n in names))
    lag = F.date_diff(F.lit(source_end), "pickup_date")
    freshness = counts.select(
        "pickup_date",
        F.lit(FRESHNESS_CHECK).alias("check_name"),
        F.lit(1).cast("long").alias("total_rows"),
        lag.cast("long").alias("failed_rows"),
        lag.cast("double").alias("fail_ratio"),
        F.when(lag <= 1, "OK").when(lag <= 7, "WARNING").otherwise("FAIL").alias("status"),
    )
    rows = graded_rules(summed, keys=["pickup_date"]).unionByName(freshness)
    return rows.withColumnRenamed("pickup_date", "loaded_date").withColumn("checked_at", ntz_literal(checked_at))


def day_metrics(fact: DataFrame, since: dt.date, source_end: dt.date, n_days: int, computed_at: dt.date) -> DataFrame:
    """Metrics of every loaded day from ``since`` on, as the window that starts there held them after that day's load."""
    return (
        fact.where(F.col("pickup_date") >= F.lit(since))
        .groupBy(F.col("pickup_date").alias("window_start"), "taxi_type")
        .agg(
            F.count(F.lit(1)).alias("trips_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_trip_amount"),
        )
        .withColumn("computed_at", F.lit(computed_at))
        .withColumn("window_end", F.least(F.date_add("window_start", n_days), F.lit(source_end)))
    )


def run_pending_days(
    spark: SparkSession,
    raw: DataFrame,
    fact_path: str,
    log_path: str,
    metrics_path: str,
    n_days: int = DEFAULT_WINDOW_DAYS,
    floor: dt.date = FACT_FLOOR,
    checked_at: dt.datetime | None = None,
) -> None:
    """Load every source day after the latest loaded one, and log checks and metrics of each day without any."""
    checked_at = checked_at or utc_now()
    loading.catch_up(spark, raw, fact_path, floor)
    fact, source_end = read_fact(spark, fact_path), latest_source_date(raw)
    log = read_table(spark, log_path, DAY_LOG_SCHEMA)
    since = first_missing(fact, log, "loaded_date")
    if since:
        rows = day_checks(fact, log, since, source_end, checked_at)
        replace_partitions(rows.select(*DAY_LOG_SCHEMA.fieldNames()), log_path, "loaded_date")
    since = first_missing(fact, read_table(spark, metrics_path, METRICS_SCHEMA), "window_start")
    if since:
        rows = day_metrics(fact, since, source_end, n_days, checked_at.date())
        replace_partitions(rows.select(*METRICS_SCHEMA.fieldNames()), metrics_path, "window_start")
