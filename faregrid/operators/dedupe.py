"""Exact repeats of whole records.

Grouping compares every column, treats two NULLs as equal and, because Spark
normalises floating-point keys, two NaNs as equal.  Map-side partial
aggregation collapses the copies of a record inside each task before the
shuffle, so even a record repeated across a third of all rows costs one row
per task, not one task for all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copies_per_record(df: DataFrame) -> DataFrame:
    """Every different record once, with ``__copies`` = how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))


def duplicate_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: total_rows, distinct_rows, duplicate_rows, repeated_groups."""
    copies = copies_per_record(df)
    return copies.groupBy(*keys).agg(
        F.sum("__copies").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("__copies") > 1).alias("repeated_groups"),
    )


def drop_repeats(df: DataFrame) -> DataFrame:
    """Each different record exactly once."""
    return df.dropDuplicates()
