"""Exact duplicates: texts with the same polynomial fingerprint, confirmed by comparing them in chunks.

A text's bytes are the coefficients of a polynomial, taken modulo two primes.
The fingerprint of two joined texts follows from theirs, by shifting the first
one by the length of the second; so the chunks of a huge text are hashed side
by side and then combined.  Texts with equal fingerprints are cut into chunks,
and equal chunks at the same place are merged before they are shuffled; only
where two chunks remain do texts differ in spite of their fingerprint, and
those are grouped by their whole wording.

Texts are equal if they are identical once A-Z are in lower case; null counts
as empty.  Rows with the same id each stay or go as their text does; a row
without an id only stays if its whole group has none.
"""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.texts import documents, per_text, stored, utf8

#: Bytes of a text that are hashed or compared at once.
HASH_CHUNK, COMPARED_CHUNK = 1 << 13, 1 << 16
KEY = ["n_bytes", "fingerprint"]
MARK = T.StructType(
    [T.StructField("n_bytes", T.LongType()), T.StructField("fingerprint", T.LongType()), T.StructField("sha256", T.StringType())]
)


@dataclass(frozen=True)
class PolynomialHash:
    """Fingerprints modulo ``primes`` (below 2**31), one value for each."""

    primes: tuple[int, ...] = (2**31 - 1, 2**31 - 19)
    base: int = 1_000_003

    @cached_property
    def powers(self) -> np.ndarray:
        """One row per prime: the factors of a chunk's bytes, the last of which counts once."""
        rows = []
        for prime in self.primes:
            row = [1]
            for _ in range(HASH_CHUNK - 1):
                row.append(row[-1] * self.base % prime)
            rows.append(row[::-1])
        return np.array(rows)

    def combine(self, left: tuple[int, ...], right: tuple[int, ...], length: int) -> tuple[int, ...]:
        """The values of two joined texts; ``length`` is that of the right one in bytes."""
        return tuple((a * pow(self.base, length, p) + b) % p for a, b, p in zip(left, right, self.primes, strict=True))

    def __call__(self, text: bytes) -> tuple[int, ...]:
        data = np.frombuffer(text, np.uint8)
        first = len(data) % HASH_CHUNK
        value = tuple((self.powers[:, HASH_CHUNK - first :] @ data[:first] % self.primes).tolist())
        for a in range(first, len(data), 64 * HASH_CHUNK):
            chunks = data[a : a + 64 * HASH_CHUNK].reshape(-1, HASH_CHUNK)
            for chunk in (chunks @ self.powers.T % self.primes).tolist():
                value = self.combine(value, tuple(chunk), HASH_CHUNK)
        return value


def marks(text: str | Column, hashing: PolynomialHash) -> Column:
    """Length, fingerprint and SHA-256 of each text in lower case."""

    def mark(data: bytes) -> tuple[int, int, str]:
        lowered = data.lower()  # of bytes, only A-Z change
        fingerprint = 0
        for value in hashing(lowered):
            fingerprint = fingerprint << 31 | value
        return len(lowered), fingerprint, hashlib.sha256(lowered).hexdigest()

    return per_text(mark, MARK)(utf8(text))


def wordings(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, hashing: PolynomialHash) -> DataFrame:
    """(id, n_bytes, fingerprint, wording) of the texts whose fingerprint is among ``keys``."""
    marked = docs.select(F.col(id_col), F.col(text_col).alias("wording"), marks(text_col, hashing).alias("mark"))
    some = marked.select(id_col, "wording", "mark.n_bytes", "mark.fingerprint").join(keys, KEY, "left_semi")
    lowered = F.translate("wording", string.ascii_uppercase, string.ascii_lowercase)
    return some.withColumn("wording", F.coalesce(lowered, F.lit("")))


def differing(texts: DataFrame) -> DataFrame:
    """The fingerprints that stand for different texts, found by comparing chunk by chunk."""
    places = F.sequence(F.lit(0).cast("long"), F.expr(f"n_bytes div {COMPARED_CHUNK}"))
    data = F.col("wording").cast("binary")
    chunks = texts.select(*KEY, F.explode(places).alias("place"), data.alias("data")).select(
        *KEY, "place", F.substring("data", F.col("place").cast("int") * COMPARED_CHUNK + 1, F.lit(COMPARED_CHUNK)).alias("chunk")
    )
    different = chunks.distinct().groupBy(*KEY, "place").count().where("count > 1")
    return different.select(*KEY).distinct()


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hashing: PolynomialHash | None = None
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every document; of equal texts the largest id stays."""
    hashing = hashing or PolynomialHash()
    docs = docs.select(F.col(id_col), F.col(text_col))
    marked = stored(docs.select(id_col, marks(text_col, hashing).alias("mark")).select(id_col, "mark.*"), "text-marks")
    size, keep = F.count("*").alias("group_size"), F.max(id_col).alias("keep_id")
    shared = stored(marked.groupBy(*KEY).agg(size, keep).where("group_size > 1"), "shared-fingerprints")
    clashes = stored(differing(wordings(docs, shared, id_col, text_col, hashing)), "clashing-fingerprints")
    grouped = marked.join(shared.join(clashes, KEY, "left_anti"), KEY, "left")
    if not clashes.isEmpty():
        texts = wordings(docs, clashes, id_col, text_col, hashing)
        by_wording = texts.groupBy("wording").agg(size, keep)
        apart = texts.join(by_wording, "wording").withColumn("sha256", F.sha2(F.col("wording").cast("binary"), 256))
        grouped = grouped.join(clashes, KEY, "left_anti").unionByName(apart.select(*grouped.columns))
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return grouped.select(
        id_col,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep_id).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document which equal one stays, and how many there are."""
    return exact_copies(documents(spark, source_dir))
