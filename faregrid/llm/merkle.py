"""Merkle manifest of a table: one root hash for everything, and a short proof for every row.

Each row is a leaf.  Per group (such as the language), the leaves stand in
ascending id order; every two consecutive nodes are hashed into one until the
group's subroot remains.  The subroots, in ascending order of their groups,
are joined to the root in the same way.

Nodes are worked through in the order of their labels (level, then place).
Each one is put into a priority queue under the label of its parent, which
takes its children from there; then the same nodes are gone through backwards,
and each hands its own path to the root down to its children.  One task
carries a block of neighbouring nodes ten levels up or down at a time; between
blocks Spark's sorted shuffle takes the queue's place.  So no task holds more
than a block, however large a group is.

A null id sorts first, and a null group is a group of its own, before all
others.  Rows with the same id are separate leaves, ordered by their hashes.
An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.texts import stored

RUN = 2  # nodes that are hashed into one
LEVELS = 10  # levels that one task climbs at a time
BLOCK = RUN**LEVELS

#: The other nodes of a run: those before a node and those after it, as joined digests.
PATH = "array<struct<before: binary, after: binary>>"
ARROW_PATH = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_digest(digests: Sequence[bytes]) -> bytes:
    """The digest of a run of nodes: SHA-256 of their digests as hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def climb(leaves: list[bytes], levels: int) -> tuple[bytes, dict[tuple[int, int], list[bytes]]]:
    """The node ``levels`` above a block of leaves, and the children of every inner node by its label."""
    if not levels:
        return leaves[0], {}
    queue = [(1, place // RUN, place, digest) for place, digest in enumerate(leaves)]
    runs = {}
    while True:
        level, place = label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == label:
            children.append(heapq.heappop(queue)[3])
        runs[label] = children
        digest = joined_digest(children)
        if level == levels:
            return digest, runs
        heapq.heappush(queue, (level + 1, place // RUN, place, digest))


def descend(leaves: int, levels: int, runs: dict[tuple[int, int], list[bytes]], above: list) -> list[list]:
    """The path of every leaf of a block; ``above`` is the path of the block's top node."""
    paths = {(levels, 0): above}
    for (level, place), children in reversed(runs.items()):
        rest = paths.pop((level, place))
        for i in range(len(children)):
            others = (b"".join(children[:i]), b"".join(children[i + 1 :]))
            paths[level - 1, place * RUN + i] = [others, *rest]
    return [paths[0, i] for i in range(leaves)]


def block_of(nodes: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    """A block's nodes in order, their digests, and how many levels to climb: fewer only below a tree's top."""
    nodes = nodes.sort_by("place")
    return nodes, nodes["digest"].to_pylist(), min(LEVELS, (nodes["total"][0].as_py() - 1).bit_length())


def parents(nodes: pa.Table) -> pa.Table:
    nodes, digests, levels = block_of(nodes)
    top, _ = climb(digests, levels)
    place, total = nodes["place"][0].as_py() // BLOCK, -(-nodes["total"][0].as_py() // BLOCK)
    return pa.table({"name": [place], "tree": nodes["tree"][:1], "place": [place], "total": [total], "digest": [top]})


def children(nodes: pa.Table, parent: pa.Table) -> pa.Table:
    nodes, digests, levels = block_of(nodes)
    above = [(step["before"], step["after"]) for step in parent["path"][0].as_py()]
    paths = descend(len(digests), levels, climb(digests, levels)[1], above)
    columns = {name: nodes[name] for name in ("name", "tree", "place", "digest")}
    subroots = parent["subroot"].to_pylist() * len(digests)
    return pa.table(columns | {"subroot": pa.array(subroots, pa.binary()), "path": pa.array(paths, ARROW_PATH)})


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}"))


def layers_of(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then their ancestors ten levels up, and so on until every tree has one node left."""
    layers, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(layers) == 1 or most > 1:
        up = in_blocks(layers[-1]).groupBy("tree", "block").applyInArrow(
            parents, "name long, tree string, place long, total long, digest binary"
        )
        layers.append(stored(up, "merkle-nodes"))
        most = -(-most // BLOCK)
    return layers


def with_paths(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add to the lowest layer the path to the top; ``tops`` (tree, place, subroot, path) has those of the trees' tops."""
    for layer in reversed(layers[:-1]):
        kind = layer.schema["name"].dataType.simpleString()
        blocks = in_blocks(layer).groupBy("tree", "block")
        tops = blocks.cogroup(tops.groupBy("tree", "place")).applyInArrow(
            children, f"name {kind}, tree string, place long, digest binary, subroot binary, path {PATH}"
        )
    return tops


def as_nodes(rows: DataFrame) -> DataFrame:
    """Number the rows (name, tree, digest) of each tree by name and digest: ``place`` from 0, ``total`` of the tree.

    The rows are sorted over all partitions and counted per partition, so a
    tree of any size is numbered without passing through one task.
    """
    order = ["name", "digest"]
    spread = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    spread = stored(spread, "merkle-order")
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("tree", "part").agg(F.count("*").alias("size")).select(
        "tree",
        "part",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(whole).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    numbered = spread.join(sizes, ["tree", "part"]).withColumn("place", F.col("before") + inside)
    return stored(numbered.select("name", "tree", "place", "total", "digest"), "merkle-leaves")


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """SHA-256 of a row, in hexadecimal: per column its length in bytes, a colon and its value as text; null is a dash."""
    values = [F.col(f"`{name}`").cast("string") for name in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def hexadecimal(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def manifest(
    rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """(id, leaf, subroot, root, path) of every row; digests are hexadecimal, those in ``path`` binary.

    ``path`` lists what stands beside the row's node on each level up to the
    root; ``folded`` computes the root from it.
    """
    group = F.col(f"`{group_col}`").cast("string")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # so that null is the lowest
    leaves = rows.select(
        F.col(f"`{id_col}`").alias("name"), tree.alias("tree"), F.unhex(leaf_digest(columns)).alias("digest")
    )
    groups = layers_of(as_nodes(stored(leaves, "merkle-digests")))
    subroots = layers_of(as_nodes(groups[-1].select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest")))
    end = subroots[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("path"))
    root = (end.first() or {"subroot": b""})["subroot"]
    tops = with_paths(subroots, end).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path"
    )
    return with_paths(groups, tops).select(
        F.col("name").alias(id_col),
        hexadecimal(F.col("digest")).alias("leaf"),
        hexadecimal(F.col("subroot")).alias("subroot"),
        F.lit(bytes(root).hex()).alias("root"),
        "path",
    )


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of a path's digests, joined from the leaf upwards."""
    steps = F.transform(path, lambda step: F.concat(hexadecimal(step["before"]), hexadecimal(step["after"])))
    return F.sha2(F.array_join(steps, ""), 256)


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and its path lead to."""

    def join(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(hexadecimal(step["before"]), node, hexadecimal(step["after"])), 256)

    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, join)


def verify(
    rows: DataFrame, proofs: DataFrame, id_col: str = "doc_id", columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Check rows against an earlier manifest of theirs: its columns, ``folded_root`` and ``verified``.

    ``folded_root`` comes from the row as it is now and its path in the
    manifest.  A row whose id is null or not in the manifest is not verified,
    and its other columns are null.  Of several leaves with one id, the one
    with the lowest digest counts.
    """
    current = rows.select(F.col(f"`{id_col}`").alias(id_col), leaf_digest(columns).alias("current"))
    first = proofs.groupBy(id_col).agg(F.min(F.struct("leaf", "subroot", "root", "path")).alias("proof"))
    found = current.join(first, id_col, "left").select(id_col, "current", "proof.*")
    found = found.withColumn("folded_root", folded("current"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("current")
