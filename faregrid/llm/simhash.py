"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a few bits.

Two fingerprints that differ in at most d bits agree on at least n - d of n
blocks of bits.  So each fingerprint is filed under every choice of n - d
blocks; only fingerprints filed together are compared, and every link is
verified by its Hamming distance.  Equal fingerprints are collapsed before,
and a file only passes on the links that join its members (at most one fewer
than members), so big groups of copies never turn into all their pairs.

Null and empty texts have no words: their fingerprint is zero and is linked
like any other.  Rows that share an id are linked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.components import connected_components
from faregrid.llm.texts import documents, per_text, stored, utf8

BITS = 64


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """The fingerprint as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    if it is set in over half of the shingles' hashes, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        first = [0, *ends[:-shingle_words].tolist()]
        last = (ends[shingle_words - 1 :] - 1).tolist()
        hashes = [digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint_column(text: str | Column = "text", shingle_words: int = 4) -> Column:
    return per_text(lambda value: simhash(value, shingle_words), T.LongType())(utf8(text))


def block_masks(blocks: int, distance: int) -> list[int]:
    """Bit masks of every choice of ``blocks - distance`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(choice) for choice in combinations(parts, blocks - distance)]


def joining_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the close fingerprints within each run of equal ``keys``.

    Compares each row with the next, the second next, ... of its run, for all
    runs at once.  A link between rows that are already connected is left out.
    """
    bits = prints.view(np.uint64)  # of a signed number, numpy would count the bits of its absolute value
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.repeat(np.r_[starts[1:], len(keys)], np.diff(np.r_[starts, len(keys)]))
    group = np.arange(len(keys))
    first, step = np.arange(len(keys)), 1
    while len(first := first[first + step < ends[first]]):
        close = np.bitwise_count(bits[first] ^ bits[first + step]) <= distance
        near = first[close]
        for i in near[group[near] != group[near + step]].tolist():
            a, b = group[i], group[i + step]
            if a != b:
                begin = starts[np.searchsorted(starts, i, side="right") - 1]
                run = group[begin : ends[i]]
                run[run == max(a, b)] = min(a, b)
                yield int(prints[i]), int(prints[i + step])
        step += 1


def close_links(prints: DataFrame, distance: int = 4, blocks: int = 6) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one row per different fingerprint.  More ``blocks`` make
    more, but smaller files; any number over ``distance`` finds all links.
    """
    masks = block_masks(blocks, distance)
    signed = [mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask for mask in masks]
    filed = prints.select(
        "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed)))
    ).select(F.xxhash64("pos", "col").alias("block"), "fingerprint")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last run may go on
            if whole:
                yield as_batch(joining_links(keys[:whole], values[:whole], distance))
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield as_batch(joining_links(keys, values, distance))

    def as_batch(links: Iterator[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(list(links), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    return filed.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = 4, shingle_words: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) per document; component_id is the smallest id reachable over links."""
    marked = stored(
        docs.select(F.col(id_col), fingerprint_column(text_col, shingle_words).alias("fingerprint")), "fingerprints"
    )
    prints = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("lowest")), "different-fingerprints")
    joined = connected_components(close_links(prints.select("fingerprint"), distance))
    groups = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    named = groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    members = stored(groups.join(named, "component").select("fingerprint", "component_id"), "components")
    return marked.join(members, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates stays, the one with the smallest id.

    Rows are told apart by id and text: different texts with one id are judged
    one by one, and of equal rows one stays.  Documents without an id stay too:
    nothing names them, so none can be told to go.
    """
    rows = docs.where("doc_id IS NOT NULL").withColumn("__row", F.struct("doc_id", F.xxhash64("text")))
    first = near_duplicates(rows, "__row").select("component_id").distinct()
    staying = rows.join(first, F.col("__row") == F.col("component_id"), "left_semi")
    number = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    named = staying.withColumn("__number", number).where("__number = 1").drop("__row", "__number")
    return named.unionByName(docs.where("doc_id IS NULL"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, source_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
