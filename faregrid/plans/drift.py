"""How far the values of raw trip columns have shifted from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.operators.conform import RAW_COLUMNS
from faregrid.plans import jobs
from faregrid.sources.tables import work_dir

#: Months (year * 100 + month) in order; each is compared with the one before it.
MONTHS = (202401, 202404, 202407)

#: Columns that are compared: all codes, ids and measures.
COMPARED = tuple(name for name, kind in RAW_COLUMNS if kind in ("bigint", "double"))

# Number of a value's range, at most about 23,000 in all; a larger value never has a smaller one.
VALUE_RANGE = "bigint(signum(value) * ceil(16 * ln(1 + least(abs(value), 1.7e308D))))"


def value_counts(raw: DataFrame, months: Sequence[int]) -> DataFrame:
    """How often each fleet's columns hold each value, one count per month; NULL stands for missing values and NaN."""
    month = F.year("pickup_datetime") * 100 + F.month("pickup_datetime")
    values = (
        raw.select("taxi_type", month.alias("month"), *(F.col(name).cast("double").alias(name) for name in COMPARED))
        .where(F.col("month").isin(*months))
        .unpivot(["taxi_type", "month"], list(COMPARED), "column_name", "value")
        .withColumn("value", F.expr("IF(isnan(value), NULL, value)"))
    )
    return values.groupBy("taxi_type", "column_name", "value").agg(
        *(F.count_if(F.col("month") == m).alias(f"n{m}") for m in months)
    )


def column_drift(raw: DataFrame, months: Sequence[int] = MONTHS) -> DataFrame:
    """Per fleet, column and month after the first: shares of missing values, and the distance between the months' values.

    The distance is the largest difference between the two months' shares of
    values up to any number: 0 for the same values in the same proportions, 1
    for months whose values don't overlap, NULL if a month has none.  Fleets
    without rows in one of two months are left out.

    Different values are added up in ranges first, so that no task has to sort
    all values of a column.
    """
    path = work_dir(raw.sparkSession, "value-counts")
    value_counts(raw, months).write.parquet(path)
    counts = raw.sparkSession.read.parquet(path)
    keys, names = ["taxi_type", "column_name"], [f"n{m}" for m in months]
    totals = counts.groupBy(*keys).agg(
        *(F.sum(n).alias(f"rows_{n}") for n in names),
        *(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(n))), F.lit(0)).alias(f"known_{n}") for n in names),
    )
    known = counts.where("value IS NOT NULL").withColumn("range", F.expr(VALUE_RANGE))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        known.groupBy(*keys, "range")
        .agg(*(F.sum(n).alias(n) for n in names))
        .select(*keys, "range", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in names))
    )
    up_to = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        known.join(ranges, [*keys, "range"])
        .select(*keys, *((F.col(f"before_{n}") + F.sum(n).over(up_to)).alias(n) for n in names))
        .join(totals.select(*keys, *(f"known_{n}" for n in names)), keys)
    )
    steps = list(zip(names[1:], names, strict=False))
    distances = placed.groupBy(*keys).agg(
        *(F.max(F.expr(f"abs(try_divide({n}, known_{n}) - try_divide({m}, known_{m}))")).alias(f"distance_{n}") for n, m in steps)
    )
    compared = F.array(
        *(
            F.struct(
                F.lit(int(n[1:])).alias("month"),
                F.lit(int(m[1:])).alias("earlier_month"),
                F.expr(f"try_divide(rows_{n} - known_{n}, rows_{n})").alias("missing_share"),
                F.expr(f"try_divide(rows_{m} - known_{m}, rows_{m})").alias("earlier_missing_share"),
                F.col(f"distance_{n}").alias("distance"),
            )
            for n, m in steps
        )
    )
    return (
        totals.join(distances, keys, "left")
        .select(*keys, F.inline(compared))
        .where("missing_share IS NOT NULL AND earlier_missing_share IS NOT NULL")
    )


def source_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_drift(jobs.raw_trips(spark, source_dir))
