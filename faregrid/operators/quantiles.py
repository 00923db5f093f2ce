"""Grouped percentiles that stay distributed however large a group grows.

One fleet, zone or hour may hold a third of all trips, so no step gathers a
group's values in one task, and none sorts them all.  ``grouped_percentiles``
reads the rows twice:

1. Values are counted per group and bracket, a narrow range of values that a
   logarithm gives.  The counts tell in which bracket a wanted rank lies.
2. Only values inside those brackets are read again.  They are counted per
   slice (a bracket has 4,096), then per value within the slices that hold a
   wanted rank.

Several groupings of the same rows (by hour, by zone, by both) share the two
passes: see ``percentiles_per_grouping``.

A percentile is the value at position ``p * (n - 1)`` of the group's sorted
values, interpolating linearly between the two neighbours.  NaN values are
ignored, like NULL; a group without values has NULL percentiles.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import work_dir

# Accuracy of approximate percentiles: rank error at most n / accuracy.
DEFAULT_APPROX_ACCURACY = 10_000

# Brackets per factor e of a value (each is about 6 % wide), and bits that number the slices of a bracket.
BRACKETS, SLICE_BITS = 16, 12
# Above the logarithm of the inverse of every double, so that sums with it stay positive.
LOG_OFFSET = 745

_V = "__pct_value"
_G = "__pct_group"
_N = "__pct_n"
_SLICE = "__pct_slice"
_BRACKET = "__pct_bracket"
_BEFORE = "__pct_before"
_C = "__pct_count"

Percentages = Mapping[str, float | Sequence[float]]


@dataclass(frozen=True)
class Grouping:
    """Columns to group by, and which rows take part (all by default)."""

    keys: Sequence[str]
    where: Column | None = None


def _with_value(df: DataFrame, value: Column) -> DataFrame:
    """Add the value, NULL for NaN.

    It is generated, not projected: Spark would write a projected expression
    out again wherever it is used, and compute it each time.
    """
    rows = df.select("*", F.inline(F.array(F.struct(value.cast("double").alias(_V)))))
    return rows.withColumn(_V, F.when(~F.isnan(_V), F.col(_V)))


def _slice(value: Column) -> Column:
    """Number of the slice of a value, 0 for NULL; a larger value never has a smaller one.

    It is never NULL, so joins on it need no filter that would compute it again.
    """
    size = F.ln(F.least(F.abs(value), F.lit(sys.float_info.max))) + F.lit(LOG_OFFSET)
    number = F.floor(size * F.lit(BRACKETS << SLICE_BITS)) * F.signum(value).cast("int")
    return F.coalesce(number, F.lit(0))


def _with_groups(df: DataFrame, groupings: Sequence[Grouping], value: Column) -> DataFrame:
    """One row per row and grouping it takes part in, with its group as a struct.

    Structs with NULL members are equal to each other, as groups are.  The
    value and its slice are computed once per row, before it is repeated.
    """
    kinds = {name: df.schema[name].dataType for grouping in groupings for name in grouping.keys}

    def group(number: int, grouping: Grouping) -> Column:
        keys = [(F.col(n) if n in grouping.keys else F.lit(None).cast(kind)).alias(n) for n, kind in kinds.items()]
        found = F.struct(F.lit(number).alias("grouping"), *keys)
        return found if grouping.where is None else F.when(grouping.where, found)

    groups = [group(number, grouping) for number, grouping in enumerate(groupings)]
    if len(groups) > 1:
        rows = _with_value(df, value).select("*", F.inline(F.array(F.struct(_slice(F.col(_V)).alias(_SLICE)))))
        rows = rows.withColumn(_G, F.explode(F.array(*groups))).where(F.col(_G).isNotNull())
    else:
        rows = df.withColumn(_G, groups[0]).where(F.col(_G).isNotNull())
        rows = _with_value(rows, value).withColumn(_SLICE, _slice(F.col(_V)))
    return rows.withColumn(_BRACKET, F.shiftright(_SLICE, SLICE_BITS))


def _rank(p: float, rounded) -> Column:
    return rounded((F.col(_N) - F.lit(1)) * F.lit(p)).cast("long")


def _holds_rank(wanted: Sequence[float], size: str) -> Column:
    """Whether a wanted rank lies among the ``size`` values that follow the first ``_BEFORE`` ones."""
    inside = [
        (_rank(p, side) >= F.col(_BEFORE)) & (_rank(p, side) < F.col(_BEFORE) + F.col(size))
        for p in wanted
        for side in (F.floor, F.ceil)
    ]
    return reduce(lambda a, b: a | b, inside)


def _earlier(*parts: str, by: str) -> Column:
    window = Window.partitionBy(*parts).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(_C).over(window), F.lit(0))


def _groups(rows: DataFrame, wanted: Sequence[float], aggs: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    """Every group with its aggregates, number of values and brackets that hold a wanted rank; stored.

    A group has a bounded number of brackets, whatever it holds.
    """
    counted = rows.groupBy(_G, _BRACKET).agg(F.count(_V).alias(_C), *aggs)
    names = counted.columns[3:]
    placed = counted.withColumn(_BEFORE, _earlier(_G, by=_BRACKET)).withColumn(_N, F.sum(_C).over(Window.partitionBy(_G)))
    holding = F.when(_holds_rank(wanted, _C), F.struct(_BRACKET, _BEFORE))
    groups = placed.groupBy(_G).agg(
        *(F.sum(name).alias(name) for name in names), F.max(_N).alias(_N), F.collect_list(holding).alias("__pct_brackets")
    )
    path = work_dir(rows.sparkSession, "percentiles")
    groups.write.parquet(path)
    return rows.sparkSession.read.schema(groups.schema).parquet(path), names


def percentiles_per_grouping(
    df: DataFrame,
    groupings: Sequence[Grouping],
    value: Column,
    percentages: Percentages,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Exact percentiles of ``value`` for the groups of several groupings at once.

    ``percentages`` maps an output column to one percentage (a double column)
    or a list of them (an array column).  ``aggs`` are counts and sums over the
    same groups.  Output columns: ``grouping`` (its number), all keys (NULL
    where a grouping does not use them), ``aggs``, then the percentile columns.
    """
    wanted = sorted({float(x) for p in percentages.values() for x in ([p] if isinstance(p, (int, float)) else p)})
    rows = _with_groups(df, groupings, value)
    groups, names = _groups(rows, wanted, aggs)
    brackets = groups.select(F.col(_G).alias("__group"), _N, F.inline("__pct_brackets")).withColumnRenamed(_BRACKET, "__bracket")
    inside = rows.where(F.col(_V).isNotNull()).select(_G, _BRACKET, _SLICE, _V).join(
        brackets, (F.col(_G) == F.col("__group")) & (F.col(_BRACKET) == F.col("__bracket"))
    )
    values = inside.groupBy(_G, _N, _BRACKET, _BEFORE, _SLICE, _V).agg(F.count("*").alias(_C))
    slices = (
        values.groupBy(_G, _N, _BRACKET, _BEFORE, _SLICE)
        .agg(F.sum(_C).alias(_C))
        .withColumn(_BEFORE, F.col(_BEFORE) + _earlier(_G, _BRACKET, by=_SLICE))
        .where(_holds_rank(wanted, _C))
        .select(F.col(_G).alias("__group"), F.col(_SLICE).alias("__slice"), F.col(_BEFORE).alias("__start"))
    )
    near = values.join(slices, (F.col(_G) == F.col("__group")) & (F.col(_SLICE) == F.col("__slice")))
    near = near.withColumn(_BEFORE, F.col("__start") + _earlier(_G, _SLICE, by=_V))

    def value_at(at: Column) -> Column:
        return F.max(F.when((at >= F.col(_BEFORE)) & (at < F.col(_BEFORE) + F.col(_C)), F.col(_V)))

    found = near.groupBy(F.col(_G).alias("__group")).agg(
        *(value_at(_rank(p, F.floor)).alias(f"__low{i}") for i, p in enumerate(wanted)),
        *(value_at(_rank(p, F.ceil)).alias(f"__high{i}") for i, p in enumerate(wanted)),
    )

    def percentile(p: float) -> Column:
        i = wanted.index(float(p))
        low, high, position = F.col(f"__low{i}"), F.col(f"__high{i}"), (F.col(_N) - F.lit(1)) * F.lit(float(p))
        between = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        return F.when(low == high, low).otherwise(between)

    return groups.join(found, F.col(_G) == F.col("__group"), "left").select(
        f"{_G}.*",
        *names,
        *(
            (percentile(p) if isinstance(p, (int, float)) else F.array(*map(percentile, p))).alias(name)
            for name, p in percentages.items()
        ),
    )


def grouped_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentages: Percentages,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``, plus counts and sums; see ``percentiles_per_grouping``."""
    return percentiles_per_grouping(df, [Grouping(list(keys))], value, percentages, aggs).drop("grouping")


def approx_grouped_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentages: Percentages,
    aggs: Sequence[Column] = (),
    accuracy: int = DEFAULT_APPROX_ACCURACY,
) -> DataFrame:
    """Approximate percentiles with bounded state per group (a mergeable sketch).

    A returned percentile lies within ``n / accuracy`` ranks of the exact one.
    """
    data = _with_value(df, value)
    cols = []
    for name, p in percentages.items():
        if isinstance(p, (int, float)):
            cols.append(F.percentile_approx(_V, float(p), accuracy).cast("double").alias(name))
        else:
            arr = F.percentile_approx(_V, [float(x) for x in p], accuracy)
            cols.append(arr.cast("array<double>").alias(name))
    return data.groupBy(*keys).agg(*aggs, *cols)
