"""Removal of long byte strings that stand elsewhere in the corpus before.

Every string of ``length`` bytes is compared with all others of the corpus:
of equal ones only the first (smallest document id, then smallest place)
stays, and each byte covered by another one goes.  What counts is the input,
not what is left of it, and no string reaches over the end of a document.

Sorting every place of a large corpus by the text that follows would move many
times its size, so places are sorted only where a repeat is possible:

1. The lowest-hashed short substring of a string is its anchor.  Neighbouring
   strings share an anchor, so a document becomes a list of runs, one per
   anchor.  Equal strings have equal anchors, so strings under an anchor that
   stands once are settled.
2. Runs that are equal as a whole are settled together: all but the first go.
3. Only the strings of the other runs are sorted one by one.

All sorting and grouping is done by Spark's external sort, and each task reads
its sorted rows as a stream, so a very common passage needs no more memory
than a rare one.  Null texts count as empty; texts shorter than ``length``
stay as they are.  Rows equal in id and text are one document and give one row;
different texts under one id are documents of their own, in the texts' order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.syncmers import BYTES, scattered, window_hashes, window_minima
from faregrid.llm.texts import documents, per_text, stored, utf8

LENGTH, ANCHOR = 100, 24

RUNS = T.ArrayType(
    T.StructType(
        [
            T.StructField("anchor", T.LongType()),  # hash of the anchor
            T.StructField("whole", T.LongType()),  # hash of all bytes of the run's strings
            T.StructField("place", T.LongType()),  # first start * 256 + number of starts
        ]
    )
)


def runs(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> list[tuple[int, int, int]]:
    """The strings of a text by anchor, as ``RUNS``."""
    if len(text) < length:
        return []
    codes = BYTES[np.frombuffer(text, np.uint8)]
    short = window_hashes(codes, anchor)
    places = np.arange(len(short), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    lowest = window_minima((short & ~low) | places, length - anchor + 1) & low  # of equal ones the first
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    count = np.diff(np.r_[first, len(lowest)])
    powers = np.cumprod(np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum(codes * powers)]
    ends = first + count + length - 1
    # both sides of a comparison are brought to the same power by multiplying with the rest
    inverse = np.cumprod(np.full(len(codes), pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
    whole = scattered((sums[ends] - sums[first]) * inverse[first] + count.astype(np.uint64))
    anchors = short[lowest[first].astype(np.int64)]
    return list(zip(anchors.view(np.int64).tolist(), whole.view(np.int64).tolist(), (first * 256 + count).tolist(), strict=True))


def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by (anchor, whole, doc_id, place), those that are copies and those still open.

    A run equal to the one before is a copy.  The first of equal runs is open
    if its anchor has other runs too, which shows in its neighbours: one row of
    each different run is kept back until the next different run arrives.
    """
    names = ["doc_id", "place", "copy"]
    held = np.empty((4, 0), np.int64)  # the last different run: anchor, whole, doc_id, place
    linked_before = False  # whether the run before it had the same anchor
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([column.to_numpy() for column in batch.columns])
        both = np.concatenate([held, rows], axis=1)
        new = np.r_[True, (both[:2, 1:] != both[:2, :-1]).any(0)]
        copies, different = both[2:, ~new], both[:, new]
        linked = different[0, 1:] == different[0, :-1]
        still_open = np.r_[linked_before, linked]
        linked_before = bool(still_open[-1])
        still_open[:-1] |= linked
        held, opened = different[:, -1:], different[2:, :-1][:, still_open[:-1]]
        columns = [*np.concatenate([copies, opened], axis=1), np.arange(copies.shape[1] + opened.shape[1]) < copies.shape[1]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
    if linked_before:
        yield pa.RecordBatch.from_arrays([pa.array(held[2]), pa.array(held[3]), pa.array([False])], names)


def later_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From strings sorted by (hash, doc_id, start), all but the first of equal ones."""
    last = None
    for batch in batches:
        if batch.num_rows:
            hashes, doc_id, start = (column.to_numpy() for column in batch.columns)
            again = hashes == np.r_[~hashes[0] if last is None else last, hashes[:-1]]
            last = hashes[-1]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[again]), pa.array(start[again] * 256 + 1)], ["doc_id", "place"])


def covered_bytes(size: int, places: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a text the strings at ``places`` (start * 256 + number of starts) cover."""
    edges = np.zeros(size + 1, np.int64)
    starts, counts = places // 256, places % 256
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + counts + length - 1, 1)
    return np.cumsum(edges[:-1]) > 0


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, number): each different row once; ``number`` tells the texts of one id apart."""
    again = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if again.isEmpty():
        return docs.withColumn("number", F.lit(0))
    shared = docs.join(again, "doc_id", "left_semi").distinct()
    return (
        docs.join(again, "doc_id", "left_anti")
        .withColumn("number", F.lit(0))
        .unionByName(shared.withColumn("number", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))))
    )


def repeated_places(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """(texts, places): packed texts by ``doc_id`` and ``number``, and the places of strings that stood before.

    On the way a place carries the number above its lowest 40 bits, which also
    puts the texts of one id in order.
    """
    pack = per_text(lambda text: zstandard.compress(text, 3), T.BinaryType())
    texts = docs.select("doc_id", "number", pack("text").alias("packed"))
    listed = docs.select("doc_id", "number", F.explode(per_text(lambda text: runs(text, length), RUNS)("text")).alias("run"))
    by_anchor = (
        listed.select("run.anchor", "run.whole", "doc_id", F.expr("run.place + shiftleft(bigint(number), 40)").alias("place"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "whole", "doc_id", "place")
    )
    sorted_out = stored(by_anchor.mapInArrow(sort_out, "doc_id long, place long, copy boolean"), "repeated-runs")

    strings = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("start", T.LongType())]))

    def open_strings(packed: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, here in zip(packed, places, strict=True):
            hashes = window_hashes(BYTES[np.frombuffer(zstandard.decompress(text.as_py()), np.uint8)], length)
            at = here.values.to_numpy()
            starts = np.concatenate([np.arange(p // 256, p // 256 + p % 256) for p in at.tolist()])
            rows.append(list(zip(hashes[starts].view(np.int64).tolist(), starts.tolist(), strict=True)))
        return pa.array(rows, pa.list_(pa.struct([("hash", pa.int64()), ("start", pa.int64())])))

    own_place = ("doc_id", "int(shiftright(place, 40)) AS number", f"place & {2**40 - 1} AS place")
    still_open = sorted_out.where("NOT copy").selectExpr(*own_place).groupBy("doc_id", "number").agg(F.collect_list("place").alias("places"))
    opened = texts.join(still_open, ["doc_id", "number"]).select(
        "doc_id", "number", F.explode(F.arrow_udf(open_strings, strings)("packed", "places")).alias("string")
    )
    later = (
        opened.select("string.hash", "doc_id", F.expr("string.start + shiftleft(bigint(number), 32)").alias("start"))
        .repartition("hash")
        .sortWithinPartitions("hash", "doc_id", "start")
        .mapInArrow(later_ones, "doc_id long, place long")
    )
    return texts, sorted_out.where("copy").select("doc_id", "place").unionByName(later).selectExpr(*own_place)


CLEANED = T.StructType(
    [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept", T.BinaryType()),
    ]
)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document (id, n_bytes, n_removed, n_spans, kept): ``kept`` are the remaining bytes of its text."""
    texts, places = repeated_places(numbered(docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))), length)

    def clean(packed: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for value, here in zip(packed, places, strict=True):
            text = np.frombuffer(zstandard.decompress(value.as_py()), np.uint8)
            gone = covered_bytes(len(text), here.values.to_numpy() if here.is_valid else np.empty(0, np.int64), length)
            spans = int((gone & ~np.r_[False, gone[:-1]]).sum())
            rows.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    found = places.groupBy("doc_id", "number").agg(F.collect_list("place").alias("places"))
    cleaned = texts.join(found, ["doc_id", "number"], "left").select("doc_id", F.arrow_udf(clean, CLEANED)("packed", "places").alias("c"))
    return cleaned.select(F.col("doc_id").alias(id_col), "c.*")


def repeat_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return remove_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
