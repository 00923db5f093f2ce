"""Top-k selections.

A global top-k plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those reach the final merge.  Per-group top-k ranks
already-aggregated rows, so a window partition holds one row per sub-group,
never raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (fewer if ``df`` is shorter)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
