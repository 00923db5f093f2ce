"""Data quality of the fact table: row rules, freshness and unnamed zones.

Results are log rows (checked_at, check_name, total_rows, failed_rows,
fail_ratio, status) that the jobs append to an append-only quality log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.conform import ntz_literal
from faregrid.operators.rules import (
    DEFAULT_RULES,
    FAIL_THRESHOLD,
    graded_rules,
    rule_counts,
)
from faregrid.plans.metrics import latest_loaded_date, latest_source_date
from faregrid.sources.tables import append_table

# Columns of the quality log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("checked_at", T.TimestampNTZType(), True),
        T.StructField("check_name", T.StringType(), True),
        T.StructField("total_rows", T.LongType(), True),
        T.StructField("failed_rows", T.LongType(), True),
        T.StructField("fail_ratio", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

FRESHNESS_CHECK = "source_target_lag_days"


def utc_now() -> dt.datetime:
    """The current UTC wall-clock time, without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _checked_at(checked_at: dt.datetime | None) -> Column:
    return ntz_literal(checked_at or utc_now()).alias("checked_at")


def quality_checks(
    fact: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    fail_threshold: float = FAIL_THRESHOLD,
    checked_at: dt.datetime | None = None,
) -> DataFrame:
    """One graded log row per rule, all rules counted in one scan of ``fact``."""
    graded = graded_rules(rule_counts(fact, rules), rules, threshold=fail_threshold)
    return graded.select(_checked_at(checked_at), *graded.columns)


def quality_by_fleet(
    fact: DataFrame, rules: Mapping[str, str] = DEFAULT_RULES, fail_threshold: float = FAIL_THRESHOLD
) -> DataFrame:
    """The graded checks computed for each fleet's rows alone."""
    return graded_rules(rule_counts(fact, rules, ["taxi_type"]), rules, ["taxi_type"], fail_threshold)


def quality_by_day(fact: DataFrame, rules: Mapping[str, str] = DEFAULT_RULES) -> DataFrame:
    """Failing rows per rule for every pickup day and fleet, to locate where bad rows come from."""
    counts = rule_counts(fact, rules, ["pickup_date", "taxi_type"])
    return counts.select("pickup_date", "taxi_type", "total_rows", *rules)


def freshness_lag(raw: DataFrame, fact: DataFrame, checked_at: dt.datetime | None = None) -> DataFrame:
    """How many days the fact table lags its source, as one graded log row.

    lag = latest raw pickup date (no floor) minus latest fact pickup date:
    OK up to 1 day, WARNING up to 7, FAIL beyond.  No row when either side is
    empty.
    """
    loaded = latest_loaded_date(fact)
    source = latest_source_date(raw, loaded)
    if loaded is None or source is None:
        return fact.sparkSession.createDataFrame([], LOG_SCHEMA)
    days = (source - loaded).days
    return fact.sparkSession.range(1).select(
        _checked_at(checked_at),
        F.lit(FRESHNESS_CHECK).alias("check_name"),
        F.lit(1).cast("bigint").alias("total_rows"),
        F.lit(days).cast("bigint").alias("failed_rows"),
        F.lit(float(days)).alias("fail_ratio"),
        F.lit("OK" if days <= 1 else "WARNING" if days <= 7 else "FAIL").alias("status"),
    )


def log_results(rows: DataFrame, log_path: str) -> None:
    """Append quality results to the quality log at ``log_path``."""
    append_table(rows.select(*LOG_SCHEMA.fieldNames()), log_path)


def hourly_quality_run(
    raw: DataFrame,
    fact: DataFrame,
    log_path: str,
    checked_at: dt.datetime | None = None,
    rules: Mapping[str, str] = DEFAULT_RULES,
) -> list[DataFrame]:
    """Run the rule checks and the freshness check and append each to the log.

    The two checks are independent: one failing does not stop the other.  The
    results appended are returned; if either check failed, its error is raised
    after the other has been logged.
    """
    checked_at = checked_at or utc_now()
    appended, errors = [], []
    for check in (
        lambda: quality_checks(fact, rules, checked_at=checked_at),
        lambda: freshness_lag(raw, fact, checked_at=checked_at),
    ):
        try:
            rows = check()
            log_results(rows, log_path)
            appended.append(rows)
        except Exception as err:  # the other check must still run
            errors.append(err)
    if errors:
        raise errors[0]
    return appended


def unknown_zone_ids(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by trips that the zone dimension cannot name.

    An id is unnamed if no zone row has it or its zone or borough is ''.
    Trips are first reduced to per-id counts, so only a few hundred rows meet
    the dimension.
    """
    sides = fact.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        ).alias("u")
    ).select("u.*")
    per_id = sides.groupBy("location_id").agg(
        F.sum("p").cast("bigint").alias("pickup_trips"), F.sum("d").cast("bigint").alias("dropoff_trips")
    )
    dim = zones.select(
        F.col("location_id").alias("__zid"),
        ((F.col("zone") != "") & (F.col("borough") != "")).alias("__named"),
    )
    joined = per_id.join(dim, per_id["location_id"] == dim["__zid"], "left")
    return (
        joined.where(F.col("__zid").isNull() | ~F.col("__named"))
        .select(
            "location_id", "pickup_trips", "dropoff_trips", F.col("__zid").isNotNull().alias("in_lookup")
        )
    )
