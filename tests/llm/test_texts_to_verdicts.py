"""Quality statistics and rules, and syncmer fingerprints."""

import random
import re

import numpy as np

from faregrid.llm import quality_rules, syncmers


def test_statistics_match_plain_counting():
    rnd = random.Random(6)
    for _ in range(200):
        text = "".join(rnd.choice(["ab ", "cd ", "é\xa0x ", "#*", "\n", "\t", "ab cd ab cd ab cd ab cd ab cd\n"]) for _ in range(rnd.randint(0, 30)))
        found = dict(zip(quality_rules.STATISTICS.names, quality_rules.text_statistics(text.encode()), strict=True))
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_repeat_words"] == len(again)


def test_rules_learn_a_planted_conjunction():
    rnd = np.random.default_rng(7)
    rows = {name: rnd.random(3000) for name in ("symbol_share", "mean_word", "repeat_share")}
    poor = ((rows["symbol_share"] > 0.7) & (rows["mean_word"] <= 0.4)) | (rows["repeat_share"] > 0.9)
    rules = quality_rules.learn_rules({k: v[:2000] for k, v in rows.items()}, poor[:2000])
    held_out = {k: v[2000:] for k, v in rows.items()}
    marked = np.any([quality_rules.covered(rule, held_out) for rule in rules], axis=0)
    assert (marked == poor[2000:]).mean() > 0.97
    assert quality_rules.learn_rules(rows, np.zeros(3000, bool)) == []


def test_odd_documents_get_a_verdict(spark):
    good = " ".join(f"word{i}" for i in range(50))
    rows = [("k", None, 1, "a"), ("k", "", 2, "a"), ("k", good, 3, "a"), ("k", good, 4, "a"), ("k", "x " * 100_000, 5, "a")]
    docs = spark.createDataFrame(rows, "kept string, text string, doc_id long, statistics string")
    labels = spark.createDataFrame([(3, None), (4, 1), (5, 0)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4]
    assert quality_rules.keep_good(docs.where("false"), labels).count() == 0


def test_anchors_do_not_depend_on_context():
    rnd = random.Random(8)
    passage = bytes(rnd.choices(b"abcdefgh ", k=3000))
    places, hashes = syncmers.anchors(passage)
    inside = syncmers.anchors(bytes(rnd.choices(b"abc", k=777)) + passage + b"tail" * 90)
    shifted = set(zip((inside[0] - 777).tolist(), inside[1].tolist(), strict=True))
    assert len(places) > 50 and set(zip(places.tolist(), hashes.tolist(), strict=True)) <= shifted


def test_anchors_match_the_definition():
    text = bytes(random.Random(9).choices(b"abcd", k=400))
    k, s = 20, 6
    inner = syncmers.window_hashes(syncmers.BYTES[np.frombuffer(text, np.uint8)], s).tolist()
    want = [i for i in range(len(text) - k + 1) if min(inner[i : i + k - s + 1]) in (inner[i], inner[i + k - s])]
    assert syncmers.anchors(text, k, s)[0].tolist() == want
    assert [inner.index(h) for h in inner] == [text.find(text[i : i + s]) for i in range(len(inner))]


def test_likeness(spark):
    rnd = random.Random(10)
    a, b = ("".join(rnd.choices("abcdefgh ", k=4000)) for _ in range(2))
    rows = [("f", a, a, a[:2000] + b[:2000], b), ("f", None, "", "x", "short"), ("f", "short", "short", "shorter", a)]
    docs = spark.createDataFrame(rows, "fingerprint string, text string, same string, half string, other string")
    found = [r[0] for r in docs.select(syncmers.fingerprint_columns("text", ["same", "half", "other"])).collect()]
    assert [[round(x["likeness"], 1) for x in row] for row in found] == [[1, 1, 0.5, 0], [1, 1, 0, 0], [1, 1, 0, 0]]
    assert all(row[0]["fingerprint"] == row[1]["fingerprint"] for row in found)
