"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture.  The mean number of copies of
its documents is the rate that turns its share of the corpus into that target.
How often one document appears is drawn from the Poisson distribution with
that mean: a hash of seed and id gives a uniform number, and the count is the
inverse of the distribution there.  The same seed always gives the same
mixture, and a recomputed task draws the same numbers.  The copies are then
dealt out at random over all partitions and put in random order there.

Documents with a null source form a source of their own.  Documents of a
source without text or with a target weight of 0 or none get no copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import documents, stored

#: A larger mean is drawn as the sum of several draws with means up to this one.
LARGEST_MEAN = 64


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(2.0**53)


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Characters of text per source (mix_source, chars): one row for each source."""
    return docs.groupBy(F.col(source_col).alias("mix_source")).agg(
        F.sum(F.coalesce(F.char_length(text_col), F.lit(0))).alias("chars")
    )


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights that lift small sources: each source's size to ``power``."""
    return sizes.select(F.col("mix_source").alias("target_source"), F.expr(f"power(double(chars), {power}D)").alias("weight"))


def repetition_rates(sizes: DataFrame, targets: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document of each source, for a mixture of ``epochs`` times the corpus.

    ``targets`` holds one row (target_source, weight) per source; weights need
    not add up to 1.  ``draws`` and ``steps`` (P(count <= k) for k = 0, 1, ...)
    describe the distribution, so that documents only compare numbers.
    """
    known = sizes.join(targets, F.expr("mix_source <=> target_source")).where("chars > 0 AND weight > 0")
    chars_per_weight = known.agg(F.expr("sum(double(chars)) / sum(double(weight))")).first()[0] or 0.0
    return (
        known.withColumn("rate", F.expr(f"{float(epochs) * chars_per_weight!r}D * weight / chars"))
        .withColumn("draws", F.expr(f"int(ceil(rate / {LARGEST_MEAN}))"))
        .withColumn("mean", F.expr("rate / draws"))
        .withColumn(
            "steps",
            F.expr(
                """aggregate(
                    sequence(1, int(mean + 12 * sqrt(mean)) + 20),
                    named_struct('p', exp(-mean), 'steps', array(exp(-mean))),
                    (s, k) -> named_struct(
                        'p', s.p * mean / k, 'steps', array_append(s.steps, element_at(s.steps, -1) + s.p * mean / k)),
                    s -> s.steps)"""
            ),
        )
        .select("mix_source", "rate", "draws", "steps")
    )


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Every document as ``doc``, once per copy, with ``copy`` (from 1) and its source's ``rate``, shuffled globally."""
    held = docs.select(F.struct("*").alias("doc"))
    key, source = F.col("doc").getField(id_col), F.col("doc").getField(source_col)
    return (
        held.join(rates, source.eqNullSafe(F.col("mix_source")))
        .withColumn(
            "copies",
            F.aggregate(
                F.sequence(F.lit(1), F.col("draws")),
                F.lit(0),
                lambda total, draw: total
                + F.size(F.filter("steps", lambda step: step <= uniform(F.lit(seed), key, draw))),
            ),
        )
        .where("copies > 0")
        .select("doc", "rate", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), F.col("doc").getField(id_col), "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .drop("place")
    )


def mix(docs: DataFrame, targets: DataFrame | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Replicate documents so that sources reach their target shares (by default tempered ones)."""
    sizes = stored(source_sizes(docs), "source-sizes")
    rates = stored(repetition_rates(sizes, tempered_weights(sizes) if targets is None else targets, epochs), "rates")
    return replicate(docs, rates, seed)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table mixed to tempered source weights, one row per copy."""
    return mix(documents(spark, source_dir)).select("doc.*", "copy", "rate")
