"""The manifest against one built level by level from the definition, with small blocks and whole ones."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faregrid.llm import merkle

SCHEMA = "path string, doc_id long, source string, lang string, n_chars long, text string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """(top, siblings of each node from below upwards)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at, strict=True):
            path.extend(nodes[i] for i in range(place // 2 * 2, min(place // 2 * 2 + 2, len(nodes))) if i != place)
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], paths


def expected(rows: list) -> dict[int, tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups[row["lang"]].append(row)
    order = sorted(groups, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    built = {lang: proofs([leaf(r) for r in groups[lang]]) for lang in order}
    root, tops = proofs([built[lang][0] for lang in order])
    return {
        row["doc_id"]: (leaf(row), built[lang][0], root, h(*path, *top))
        for lang, top in zip(order, tops, strict=True)
        for row, path in zip(groups[lang], built[lang][1], strict=True)
    }


def table(spark, count: int, langs: list) -> object:
    rnd = random.Random(count)
    rows = [
        ("x", 5 * i - 40, rnd.choice(["web", None]), rnd.choice(langs), rnd.choice([None, i]), rnd.choice([None, "", "é\n" * i]))
        for i in range(count)
    ]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    ("count", "langs"), [(1, ["en"]), (3, ["en"]), (97, ["en", "en", "en", "", None, "ü", "z"]), (2600, ["en", "en", "fr"])]
)
def test_manifest_equals_the_definition(spark, count, langs):
    docs = table(spark, count, langs)
    found = merkle.manifest(docs).withColumn("proof", merkle.proof_digest()).collect()
    want = expected(docs.collect())
    assert len(found) == count
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == want


def test_only_changed_rows_fail(spark):
    docs = table(spark, 60, ["en", "fr", None])
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 10, "other").otherwise(F.col("text")))
    more = changed.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = merkle.verify(more, merkle.manifest(docs)).collect()
    assert len(rows) == 61
    assert {r["doc_id"] for r in rows if not r["verified"]} == {10, None}


def test_repeated_rows_and_null_ids_are_leaves(spark):
    rows = [("x", 1, "web", "en", 1, "a")] * 3 + [("x", 1, "web", "en", 1, "b"), ("x", None, "web", "en", 1, "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.manifest(docs)
    assert found.count() == 5
    assert found.where(merkle.folded("leaf") != F.col("root")).count() == 0
    leaves = {row["text"]: leaf(row) for row in docs.collect()}
    known = 3 if leaves["a"] < leaves["b"] else 1  # rows that equal the lowest leaf of their id
    assert merkle.verify(docs, found).where("verified").count() == known


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify(docs, merkle.manifest(docs)).count() == 0
