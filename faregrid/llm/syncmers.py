"""Document fingerprints from closed syncmers.

A k-mer (k bytes of a text) is a closed syncmer if the smallest of its inner
s-byte substrings stands at its first or last place.  That depends on the
k-mer alone, not on what surrounds it, so a passage has the same anchors in
every text that holds it.  An anchor is kept with its place; two texts are
alike as far as their anchors match in the same arrangement: an equal anchor
counts if its shift between the texts is also that of a neighbouring match.

A short text may have no closed syncmer; its one anchor is then the hash of the
whole text.  Null and empty texts have none; two of them are fully alike.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.texts import utf8

K, S = 64, 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scattered(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


BYTES = scattered(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` codes, joined from runs of powers of two."""
    total, have, run, size, power = None, 0, codes, 1, int(MULTIPLIER)
    while True:
        if width & size:
            if total is None:
                total = run
            else:
                n = len(codes) - have - size + 1
                total = total[:n] * np.uint64(power) + run[have : have + n]
            have += size
        if have == width:
            return scattered(total)
        run = run[:-size] * np.uint64(power) + run[size:]
        power, size = power * power % 2**64, 2 * size


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the closed syncmers of a text, in order; hashes are 32-bit."""
    codes, places = BYTES[np.frombuffer(text, np.uint8)], np.empty(0, np.int64)
    if len(text) >= k:
        inner = window_hashes(codes, s)
        span = k - s + 1
        lowest = window_minima(inner, span)
        places = np.flatnonzero((lowest == inner[: len(lowest)]) | (lowest == inner[span - 1 :]))
    if not len(places):
        whole = window_hashes(codes, len(text)) if text else np.empty(0, np.uint64)
        return np.zeros(len(whole), np.int64), (whole >> np.uint64(32)).astype(np.uint32)
    # inner hashes at both edges and in the middle stand for the k-mer
    parts = [inner[places + shift] for shift in (*range(0, k - s, s), k - s)]
    mixed = parts[0]
    for part in parts[1:]:
        mixed = scattered(mixed * MULTIPLIER + part)
    return places, (mixed >> np.uint64(32)).astype(np.uint32)


def ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, order): equal hashes are numbered by occurrence, keys are sorted."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    heads = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]]) if len(hashes) else np.empty(0, np.int64)
    number = np.arange(len(hashes)) - np.repeat(heads, np.diff(np.r_[heads, len(hashes)]))
    return (in_order.astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64), order


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Share of the anchors of both texts that match in the same arrangement, 0 to 1."""
    total = len(a[0]) + len(b[0])
    if not total:
        return 1.0
    (keys_a, order_a), (keys_b, order_b) = ranked(a[1]), ranked(b[1])
    _, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    here, there = a[0][order_a[in_a]], b[0][order_b[in_b]]
    shift = (there - here)[np.argsort(here)]
    if total > 2:
        same = shift[1:] == shift[:-1]
        return 2 * int((np.r_[False, same] | np.r_[same, False]).sum()) / total
    return 1.0


def as_text(found: tuple[np.ndarray, np.ndarray]) -> str:
    """The anchors' hashes in order, eight hexadecimal digits each."""
    return found[1].astype(">u4").tobytes().hex()


COMPARED = T.StructType([T.StructField("fingerprint", T.StringType()), T.StructField("likeness", T.DoubleType())])


def fingerprint_columns(text: str | Column, others: Sequence[str | Column] = ()) -> Column:
    """The fingerprints of a text and of others, each with its likeness to the first.

    Returns an array of ``COMPARED``, the text itself first.
    """

    def compare(*columns: pa.Array) -> pa.Array:
        rows = []
        for texts in zip(*columns, strict=True):
            found = [anchors(value.as_py()) for value in texts]
            rows.append([(as_text(other), likeness(found[0], other)) for other in found])
        return pa.array(rows, pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])))

    return F.arrow_udf(compare, T.ArrayType(COMPARED))(utf8(text), *map(utf8, others))
