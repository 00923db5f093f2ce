"""Row-level quality rules and their grading.

Each rule is one SQL predicate; a row may break several.  All rules are
counted in a single aggregation (one scan), grouped or global, and rules only
report: they never drop or change rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven row rules: check name -> predicate that a failing row satisfies.
DEFAULT_RULES: dict[str, str] = {
    "invalid_duration": "dropoff_datetime <= pickup_datetime",
    "negative_amounts": "total_amount < 0 OR fare_amount < 0",
    "negative_distance": "trip_distance < 0",
    "missing_pickup_zone": "pickup_location_id = 0",
    "missing_dropoff_zone": "dropoff_location_id = 0",
    "extreme_distance": "trip_distance > 100",
    "extreme_amount": "total_amount > 500",
}

# A check whose share of failing rows exceeds this is graded FAIL.
FAIL_THRESHOLD = 0.01


def rule_counts(
    fact: DataFrame, rules: Mapping[str, str] = DEFAULT_RULES, keys: Sequence[str] = ()
) -> DataFrame:
    """``total_rows`` and one failing-row count per rule, per group of ``keys``."""
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(F.coalesce(F.expr(pred), F.lit(False))).alias(name)
        for name, pred in rules.items()
    ]
    if keys:
        return fact.groupBy(*keys).agg(*aggs)
    return fact.agg(*aggs)


def fail_ratio(failed: Column, total: Column) -> Column:
    """failed / total as a double, 0 when there are no rows."""
    return F.when(total == 0, F.lit(0.0)).otherwise(failed.cast("double") / total.cast("double"))


def grade(failed: Column, ratio: Column, threshold: float = FAIL_THRESHOLD) -> Column:
    """OK with no failures, FAIL above the threshold share, WARNING in between."""
    return (
        F.when(failed == 0, F.lit("OK"))
        .when(ratio > F.lit(threshold), F.lit("FAIL"))
        .otherwise(F.lit("WARNING"))
    )


def graded_rules(
    counts: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    keys: Sequence[str] = (),
    threshold: float = FAIL_THRESHOLD,
) -> DataFrame:
    """One row per group and rule: check_name, total_rows, failed_rows, fail_ratio, status."""
    long = counts.unpivot(
        [*keys, "total_rows"], list(rules), "check_name", "failed_rows"
    )
    ratio = fail_ratio(F.col("failed_rows"), F.col("total_rows"))
    return long.select(
        *keys,
        "check_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        ratio.alias("fail_ratio"),
        grade(F.col("failed_rows"), ratio, threshold).alias("status"),
    )
