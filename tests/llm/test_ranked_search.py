"""Ranked search against scoring every document for every query by the formula."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from faregrid.llm import ranked_search
from faregrid.llm.ranked_search import Scorer, search

DOCS = "rank string, text string, doc_id long, score string"
ITEMS = "text string, item_id long, doc_id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_formula(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms(text))) for _, text, doc_id, _ in docs if terms(text)]
    n_docs, all_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for text, item_id, _ in items:
        scores = []
        for doc_id, count in counted:
            m = 100 - 25 + 25 * sum(count.values()) * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                for t in terms(text)
                if count[t]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("block_terms", [200_000, 15])
def test_finds_what_the_formula_finds(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    rnd = random.Random(6)
    words = ["the", "The", "of", "Zürich", "日本", "x1", *(f"w{i}" for i in range(60))]
    weights = [40, 20, 20, 3, 2, 1, *(60 / (i + 1) for i in range(60))]

    def text(most: int) -> str:
        return "".join(w + rnd.choice([" ", "-", "_", "\n", "\x7f", " \0"]) for w in rnd.choices(words, weights, k=rnd.randint(0, most)))

    docs = [("x", text(80), 3 * i - 90, "y") for i in range(500)]
    docs += [("x", None, 5000, "y"), ("x", "", 5001, "y"), ("x", "--", 5002, "y"), ("x", "w7 w50", None, "y")]
    docs += [("x", "the w9 of w31", i, "y") for i in range(6000, 6040)]  # more ties than places
    items = [(text(12), i % 14, "z") for i in range(15)] + [(None, 90, "z"), ("w31 w9 unknown", 91, "z"), ("the the", None, "z")]
    found = search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k=5)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, by_formula(docs, items, 5)))


def test_batches_share_their_best_scores():
    """Scored in small batches or at once, the best documents are the same."""
    rnd = np.random.default_rng(7)
    queries = [[(int(c), int(rnd.integers(1, 9000))) for c in rnd.choice(40, 12, replace=False)] for _ in range(8)]
    docs = [np.sort(rnd.choice(40, rnd.integers(0, 12), replace=False)) for _ in range(900)]
    found = []
    for step in (900, 50, 7):
        scorer = Scorer(queries, 10)
        counts = np.random.default_rng(8).integers(1, 4, 900)
        for a in range(0, 900, step):
            part, sizes = docs[a : a + step], np.array([len(d) for d in docs[a : a + step]])
            ids = np.arange(a, a + len(part))
            scorer.add(ids, 75 + ids % 50, sizes, np.concatenate(part), np.repeat(counts[a : a + step], sizes))
        found.append([(s.tolist(), i.tolist()) for s, i in scorer.best])
    assert found[0] == found[1] == found[2]


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs, items = spark.createDataFrame([("x", "a", 1, "y")], DOCS), spark.createDataFrame([("a", 1, "z")], ITEMS)
    assert [search(*tables).count() for tables in ((no_docs, items), (docs, no_items), (docs, items))] == [0, 0, 1]
