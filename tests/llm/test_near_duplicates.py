"""SimHash groups, connected components and mixing against brute force."""

import math
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from faregrid.llm import mixing
from faregrid.llm.components import connected_components
from faregrid.llm.simhash import close_links, joining_links, keep_one_each, near_duplicates, simhash

SCHEMA = "fingerprint string, text string, doc_id long, component string"


def components(nodes: list, linked) -> dict:
    """Smallest reachable node of each node, by trying all pairs."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_fingerprint_counts_bits():
    text = "One two  three\tFOUR five six one two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode()) % 2**64 == want
    assert simhash(b"A b") % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash(b" \n") == 0


def test_links_connect_all_close_fingerprints(spark):
    rnd = random.Random(3)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:12]:
        for _ in range(12):  # chains of near fingerprints
            for bit in rnd.sample(range(64), rnd.randint(1, 5)):
                start ^= 1 << bit
            prints.add(start)
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)

    def close(a: int, b: int) -> bool:
        return ((a ^ b) % 2**64).bit_count() <= 4

    links = close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    assert all(close(a, b) for a, b in links.collect())
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == components(signed, close)


def test_a_crowded_file_passes_on_few_links():
    prints = np.arange(16, dtype=np.int64)
    links = list(joining_links(np.zeros(16, np.int64), prints, 4))
    assert len(links) == 15


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (3, 2), (2, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 180)}


def test_groups_of_odd_documents(spark):
    long_text = " ".join(f"w{i}" for i in range(3000))
    texts = {5: long_text, 3: long_text.upper(), 9: long_text + " end", 1: None, 2: "", 4: " \t", 7: "a b c", 8: "other words here now"}
    docs = spark.createDataFrame([("f", t, i, "c") for i, t in texts.items()], SCHEMA)
    got = {r[0]: r[2] for r in near_duplicates(docs).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 1: 1, 2: 1, 4: 1, 7: 7, 8: 8}
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 7, 8]
    assert near_duplicates(docs.where("false")).count() == 0
    nameless = docs.unionByName(spark.createDataFrame([("f", t, None, "c") for t in ("a b c", None, "quite new")], SCHEMA))
    assert sorted(r["doc_id"] or -1 for r in keep_one_each(nameless).collect()) == [-1, -1, -1, 1, 3, 7, 8]


def test_rows_with_one_id_are_judged_one_by_one(spark):
    texts = [(1, "a b c d e"), (2, "a b c d e"), (2, "quite another text"), (2, "quite another text"), (3, "the third")]
    docs = spark.createDataFrame([("f", text, i, "c") for i, text in texts], SCHEMA)
    kept = sorted((r["doc_id"], r["text"]) for r in keep_one_each(docs).collect())
    assert kept == [(1, "a b c d e"), (2, "quite another text"), (3, "the third")]


def test_mixture_meets_targets(spark):
    rows = [(i, "x" * 50, "large" if i % 10 else None, i) for i in range(6000)]
    docs = spark.createDataFrame(rows, "copy int, text string, source string, doc_id long")
    targets = spark.createDataFrame([("large", 1.0), (None, 1.0), ("absent", 5.0)], "target_source string, weight double")
    mixed = mixing.mix(docs, targets).select("doc.*").groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert abs(counts["large"] - 3000) < 5 * math.sqrt(3000)
    assert abs(counts[None] - 3000) < 5 * math.sqrt(3000)
    assert mixing.mix(docs.where("false"), targets).count() == 0


def test_counts_follow_the_poisson_distribution(spark):
    docs = spark.createDataFrame([(i, "s") for i in range(4000)], "doc_id long, source string")
    for mean in (0.7, 150.0):
        sizes = spark.createDataFrame([("s", 100)], "mix_source string, chars long")
        targets = spark.createDataFrame([("s", 1.0)], "target_source string, weight double")
        rates = mixing.repetition_rates(sizes, targets, epochs=mean)
        copies = mixing.replicate(docs, rates, seed=4).groupBy("doc.doc_id").count().toPandas()["count"].to_numpy()
        copies = np.r_[copies, np.zeros(4000 - len(copies))]
        assert abs(copies.mean() - mean) < 5 * math.sqrt(mean / 4000)
        assert 0.85 < copies.var() / mean < 1.15


def test_copies_invert_the_distribution(spark):
    """Each document has as many copies as the distribution function, summed up term by term, stays below its number."""
    docs = spark.createDataFrame([(i, "s") for i in range(300)], "doc_id long, source string")
    sizes = spark.createDataFrame([("s", 10)], "mix_source string, chars long")
    targets = spark.createDataFrame([("s", 1.0)], "target_source string, weight double")
    rates = mixing.repetition_rates(sizes, targets, epochs=2.5)
    found = {r[0]: r[1] for r in mixing.replicate(docs, rates, seed=7).groupBy("doc.doc_id").count().collect()}
    numbers = docs.select("doc_id", mixing.uniform(F.lit(7), F.col("doc_id"), F.lit(1))).collect()
    for doc_id, number in numbers:
        copies, term, total = 0, math.exp(-2.5), math.exp(-2.5)
        while total <= number:
            copies += 1
            term *= 2.5 / copies
            total += term
        assert found.get(doc_id, 0) == copies
