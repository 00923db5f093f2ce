"""Quality checks day by day: loads that hold failing days back, and counts kept for days that did not change.

``load_audited_days`` writes the pending days once, beside the tables, judges
each by itself and only then moves it to where it belongs.  Readers of the fact
table never see a day that was not judged.

``checks_of_changed_days`` gives the same log rows as ``quality.quality_checks``
over the whole table, but reads only days whose files changed since its last run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.conform import FACT_FLOOR, fact_rows, ntz_literal
from faregrid.operators.rules import DEFAULT_RULES, fail_ratio, grade, graded_rules, rule_counts
from faregrid.plans import jobs
from faregrid.plans.quality import LOG_SCHEMA, utc_now
from faregrid.sources.tables import day_versions, move_days, read_fact, read_table, replace_partitions, stage_days, work_dir

# Failing rows per rule of every day, with the version of the day's files that was counted.
COUNTS_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType(), True) for name in ("total_rows", *DEFAULT_RULES, "version")]
    + [T.StructField("pickup_date", T.DateType(), True)]
)


def day_verdicts(fact: DataFrame) -> DataFrame:
    """Rows of every day and the rules that grade it FAIL, in the order of the rules."""
    failed = [
        F.when(grade(F.col(name), fail_ratio(F.col(name), F.col("total_rows"))) == "FAIL", F.lit(name))
        for name in DEFAULT_RULES
    ]
    return rule_counts(fact, keys=["pickup_date"]).select(
        "pickup_date", "total_rows", F.array_compact(F.array(*failed)).alias("failed_checks")
    )


def load_audited_days(
    spark: SparkSession, raw: DataFrame, fact_path: str, held_path: str, floor: dt.date = FACT_FLOOR
) -> None:
    """Load every source day that neither table holds: into the fact table if no rule fails it, else into the held table.

    Days move one by one, the earliest first.  After a stop, days already moved
    stay where they are and a rerun judges the others anew.  Late rows of a
    judged day are left out, as in the daily load; a held day is released by
    ``loading.load_day`` once its source is mended and its held folder is gone.
    """
    judged = read_fact(spark, fact_path).unionByName(read_fact(spark, held_path)).select("pickup_date").distinct()
    done = [row[0] for row in judged.collect()]  # one per calendar day
    staged = stage_days(fact_rows(raw, floor).where(~F.col("pickup_date").isin(done)), fact_path)
    failing = day_verdicts(read_fact(spark, staged)).where(F.size("failed_checks") > 0).select("pickup_date")
    held = {row[0].isoformat() for row in failing.collect()}
    move_days(spark, staged, lambda day: held_path if day in held else fact_path)


def audit_report(spark: SparkSession, fact_path: str, held_path: str) -> DataFrame:
    """Every audited day with its rows, the rules that fail it and whether it was published."""
    published = day_verdicts(read_fact(spark, fact_path)).withColumn("published", F.lit(True))
    return published.unionByName(day_verdicts(read_fact(spark, held_path)).withColumn("published", F.lit(False)))


def audited_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit and load every source day into new tables; the report on them."""
    path = work_dir(spark, "audited")
    load_audited_days(spark, jobs.raw_trips(spark, source_dir), f"{path}/fact", f"{path}/held")
    return audit_report(spark, f"{path}/fact", f"{path}/held")


def refresh_day_counts(spark: SparkSession, fact_path: str, counts_path: str) -> tuple[list[dt.date], list[dt.date]]:
    """Count the days whose files changed since they were last counted; (all days, days counted now).

    Versions are taken before the rows are read: a day rewritten meanwhile is
    counted again next time.
    """
    versions = [tuple(row) for row in day_versions(spark, fact_path).collect()]  # one per calendar day
    known = {tuple(row) for row in read_table(spark, counts_path, COUNTS_SCHEMA).select("pickup_date", "version").collect()}
    changed = [(day, version) for day, version in versions if (day, version) not in known]
    days = [day for day, _ in changed]
    if days:
        counts = rule_counts(read_fact(spark, fact_path).where(F.col("pickup_date").isin(days)), keys=["pickup_date"])
        counted = counts.join(spark.createDataFrame(changed, "pickup_date date, version long"), "pickup_date")
        replace_partitions(counted.select(*COUNTS_SCHEMA.fieldNames()), counts_path, "pickup_date")
    return [day for day, _ in versions], days


def checks_of_changed_days(
    spark: SparkSession, fact_path: str, counts_path: str, checked_at: dt.datetime | None = None
) -> DataFrame:
    """One graded log row per rule over the whole fact table, from stored counts where days did not change."""
    days, _ = refresh_day_counts(spark, fact_path, counts_path)
    counts = read_table(spark, counts_path, COUNTS_SCHEMA).where(F.col("pickup_date").isin(days))
    summed = counts.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("total_rows", *DEFAULT_RULES)))
    rows = graded_rules(summed).withColumn("checked_at", ntz_literal(checked_at or utc_now()))
    return rows.select(*LOG_SCHEMA.fieldNames())
