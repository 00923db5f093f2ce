"""Exact copies against grouping by the whole text, also where fingerprints clash."""

import hashlib
import random
from collections import defaultdict

import pytest

from faregrid.llm.exact_copies import HASH_CHUNK, PolynomialHash, exact_copies

SCHEMA = "fingerprint string, text string, doc_id long, keep_id string"


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_fingerprints_of_parts_combine():
    rnd, hashing = random.Random(3), PolynomialHash()
    for size in (0, 1, 100, HASH_CHUNK, HASH_CHUNK + 1, 70 * HASH_CHUNK + 5):
        text = rnd.randbytes(size)
        for cut in (0, size // 3, size):
            assert hashing.combine(hashing(text[:cut]), hashing(text[cut:]), size - cut) == hashing(text)
        by_definition = [0, 0]
        for byte in text[:20_000]:
            by_definition = [(v * hashing.base + byte) % p for v, p in zip(by_definition, hashing.primes, strict=True)]
        assert hashing(text[:20_000]) == tuple(by_definition)


@pytest.mark.parametrize("hashing", [PolynomialHash(), PolynomialHash(primes=(3, 2))])
def test_groups_equal_texts(spark, hashing):
    """With tiny primes nearly all fingerprints of a length clash."""
    rnd = random.Random(4)
    long = "lang Ärger\n" * 20_000
    texts = ["".join(rnd.choice("aAbBÉé ") for _ in range(rnd.randint(0, 4))) for _ in range(400)]
    texts += [None, "", long, long.upper().replace("Ä", "Ä"), long[:-1] + "x", long[:-1] + "y", long]
    docs = spark.createDataFrame([("x", text, 7 * i - 300, "y") for i, text in enumerate(texts)], SCHEMA).repartition(5)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lowered(text)].append(7 * i - 300)
    want = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids
    }
    rows = exact_copies(docs, hashing=hashing).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want


def test_repeated_and_missing_ids(spark):
    rows = [("x", "a", 1, "y"), ("x", "a", 1, "y"), ("x", "A", None, "y"), ("x", "b", None, "y"), ("x", "b", None, "y")]
    found = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 2, True), (0, 2, True), (0, 3, False), (1, 3, True), (1, 3, True),
    ]


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
