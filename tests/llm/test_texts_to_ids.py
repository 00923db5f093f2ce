"""Token files and sentence pieces against their tokenizers, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from faregrid.llm.pieces import (
    Unigram,
    decode_column,
    encode_column,
    log_scores,
    round_trip_column,
    with_piece_ids,
)
from faregrid.llm.token_files import ByteLevelWords, TokenFile, read_token_files, write_token_files
from faregrid.llm.word_ids import WordIds

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "ids string, text string, doc_id long"


def odd_texts(count: int) -> list[str]:
    rnd = random.Random(1)
    letters = "abcdefgh  ééè\n\t 漢字😀ﬁ0123ABCthe '\xa0\x1c \x85s"
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))) for _ in range(count)]
    return [*made, "", " ", "   ", " x", "x ", "x" * 5000, "<|endoftext|> a<|endoftext|>", "don't we'll  it's"]


def test_words_give_the_ids_of_the_whole_text():
    """Compared with a tokenizer of its own, so that no setting can hide a difference."""
    name = "<|endoftext|>"
    texts = odd_texts(1500) + [f"x {name} a", f"{name}a", f"a{name}b  {name}  c", f" {name}", f"\n {name}\n", f"a b c {name}{name} d e"]
    words, tokenizer = ByteLevelWords(BYTE_LEVEL), Tokenizer.from_file(BYTE_LEVEL)
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again():
    rnd = random.Random(9)
    texts = [[str(rnd.randint(0, 200)) for _ in range(rnd.randint(0, 30))] for _ in range(300)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.array(rnd.sample(range(len(words)), len(words)))
        ids = [[int(words[i])] * (int(words[i]) % 4) for i in order]
        return order, np.array([x for part in ids for x in part], np.int32), np.array(list(map(len, ids)))

    store = WordIds(encode, limit=40)
    for a in range(0, len(texts), 7):
        ids, counts = store.texts(texts[a : a + 7])
        want = [[int(w) for w in text for _ in range(int(w) % 4)] for text in texts[a : a + 7]]
        assert (ids.tolist(), counts.tolist()) == ([x for part in want for x in part], list(map(len, want)))


def test_viterbi_finds_the_best_segmentation():
    """Compared with the sum of scores of every segmentation, found without a trie."""
    pieces = [("", 0.0), (" a", -1.0), ("a", -2.0), ("b", -2.5), ("ab", -3.0), ("bc", -1.5), (" ", -1.2), ("abc", -9.0), ("é", -4.0)]
    byte_ids = np.arange(100, 356)
    model = Unigram([(p.encode(), s) for p, s in pieces] + [(b"", 0.0)] * 400, byte_ids)
    scores = dict(pieces[1:])
    rnd = random.Random(2)

    def best(text: str) -> float:
        found = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                part = text[start:end]
                alone = model.unknown if len(part) == 1 and part not in scores else -np.inf
                found[end] = max(found[end], found[start] + scores.get(part, alone))
        return found[-1]

    for _ in range(300):
        text = "".join(rnd.choice("aabbc éx") for _ in range(rnd.randint(1, 12)))
        ids, _ = model.encode([text.encode()])
        got = sum(scores[pieces[i][0]] for i in ids if i < 100)
        unknown = sum(1 for c in text if c in "cx") - sum(pieces[i][0].count("c") for i in ids if i < 100)
        assert got + unknown * model.unknown == pytest.approx(best(" " + text))
        assert model.decode(ids) == text.encode()


def test_pieces_round_trip(spark):
    texts = [*odd_texts(300), None]
    docs = spark.createDataFrame([("x", t, i) for i, t in enumerate(texts)], SCHEMA)
    rows = docs.withColumn("found", encode_column("text", PIECES)).withColumn("back", decode_column("found", PIECES)).collect()
    assert len(rows) == len(texts)
    assert all(r["back"] == (r["text"] or "") for r in rows)
    scores = log_scores(docs, PIECES)
    coded = docs.select(round_trip_column("text", PIECES, scores).alias("a"), encode_column("text", PIECES, scores).alias("b"))
    assert coded.where("a.restored AND a.piece_ids = b").count() == len(texts)


def test_common_words_stay_whole(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ["they belong together", "these things belong to other people", "people who belong", None, ""] * 20
    docs = spark.createDataFrame([("x", t, i) for i, t in enumerate(texts)], SCHEMA)
    library = SentencePieceProcessor(model_file=PIECES)
    for row in with_piece_ids(docs, PIECES).collect():
        assert row["piece_ids"] == library.encode(row["text"] or "")


def test_token_files_round_trip(spark, scratch):
    texts = [*odd_texts(300), None]
    docs = spark.createDataFrame([("x", t, 3 * i - 50) for i, t in enumerate(texts)], SCHEMA)
    write_token_files(docs.repartition(5), f"file://{scratch}/out", BYTE_LEVEL)
    rows = sorted(read_token_files(spark, f"file://{scratch}/out").collect())
    tokenizer, start = Tokenizer.from_file(BYTE_LEVEL), 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["doc_id"], row["start"], zlib.crc32(row["ids"])) == (3 * i - 50, start, zlib.crc32(want.tobytes()))
        start += len(want)
    file = TokenFile(spark.read.parquet(f"file://{scratch}/out/manifest").first()["file"])
    some = file.doc_ids[[0, -1]].tolist()
    assert sorted(file.read([*some, 10**9])) == some


def test_damaged_frame_is_noticed(spark, scratch):
    write_token_files(spark.createDataFrame([("x", "some text", 1)], SCHEMA), f"file://{scratch}/out", BYTE_LEVEL)
    name = spark.read.parquet(f"file://{scratch}/out/manifest").first()["file"]
    path = name.removeprefix("file://")
    with open(path, "r+b") as file:  # deliberately damaged for the test
        file.seek(8)
        file.write(b"\x55\xaa")
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(name).frame(0)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    write_token_files(docs, f"file://{scratch}/out", BYTE_LEVEL)
    assert read_token_files(spark, f"file://{scratch}/out").count() == 0
    assert docs.select(encode_column("text", PIECES)).count() == 0
