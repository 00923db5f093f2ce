"""Connected components of a link table, without holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Repeats two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, about the smallest node it knows.  Both
    keep the components and shorten paths, so the number of rounds grows with
    the logarithm of a component's size.  A round's minima are aggregated
    before they are shuffled, so a node with very many links stays harmless.
    """

    def content(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").selectExpr("b AS a", "low AS b")
        wide = stored(larger.where("a <> b").distinct(), "links")
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        smaller = wide.join(lowest, "a").selectExpr("b AS a", "low AS b").where("a <> b")
        after = stored(smaller.unionByName(lowest.selectExpr("a", "low AS b")).distinct(), "links")
        if content(after) == content(edges):
            break
        edges = after
    return edges.selectExpr("a AS node", "b AS component").unionByName(
        edges.selectExpr("b AS node", "b AS component").distinct()
    )
