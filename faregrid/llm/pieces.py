"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

Pieces come from a vocabulary file.  A text's best segmentation is the one with
the highest sum of log scores; characters that no piece holds fall back to one
piece per UTF-8 byte.  The scores in files of merged pairs are ranks, which
have no meaning as a sum, so ``log_scores`` derives them from a corpus: the log
share of each piece among all pieces that the file's own merges cut it into.  Blanks are written as the
marker U+2581, one marker is put before the text, and decoding undoes both, so
a text comes back exactly (a U+2581 in the text itself comes back as a blank).

Null texts count as empty; an empty text has no ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.texts import documents, tokenizer_file, utf8
from faregrid.llm.word_ids import WordIds, in_groups

MARKER = "▁".encode()
#: A run of blanks and the letters after it; pieces never reach into the next one.
WORDS = re.compile(rb" *[^ ]+| +")
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Different words whose pieces a Python worker remembers; 100,000 take about 20 MB.
WORDS_HELD = 300_000


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, each with the blanks before it."""
    return WORDS.findall(b" " + text.replace(MARKER, b" ")) if text else []


@dataclass
class DoubleArray:
    """A trie in two arrays: from state s, byte c leads to t = base[s] + c if check[t] == s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray  # the piece that ends in a state, or -1

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> DoubleArray:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        size = 2 * len(children) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = np.zeros(size, bool)
        taken[:256] = True  # no byte leads from a state without children to a real one
        place, free = {0: 0}, 256
        for node, below in enumerate(children):
            state = place[node]
            value[state] = ends.get(node, -1)
            if not below:
                continue
            codes = np.fromiter(below, np.int64, len(below))
            while taken[free]:
                free += 1
            reach = 64
            while True:
                offsets = free + np.flatnonzero(~taken[free : free + reach]) - codes.min()
                fits = np.flatnonzero(~taken[offsets[offsets + 256 < size, None] + codes].any(1))
                if len(fits):
                    break
                reach *= 8
                if free + reach > 8 * size:
                    more = np.zeros(size, np.int32)
                    base, check, value = np.r_[base, more], np.r_[check, more - 1], np.r_[value, more - 1]
                    taken = np.r_[taken, more.astype(bool)]
                    size *= 2
            base[state] = offset = int(offsets[fits[0]])
            for byte, child in below.items():
                place[child] = offset + byte
                check[offset + byte] = state
                taken[offset + byte] = True
        return cls(base, check, value)


class Unigram:
    """Encodes words by Viterbi and decodes ids for one vocabulary."""

    def __init__(self, pieces: list[tuple[bytes, float]], byte_ids: np.ndarray):
        """``pieces``: text (marker as a blank) and log score by id, empty text for ids that no text has."""
        held = {text: i for i, (text, _) in reversed(list(enumerate(pieces))) if text}
        if any(b" " in text.lstrip(b" ") for text in held):
            raise ValueError("pieces that hold a marker after other characters are not supported")
        self.held = held
        self.byte_ids = byte_ids.astype(np.int32)
        self.texts = [text for text, _ in pieces]
        for byte, i in enumerate(byte_ids.tolist()):
            self.texts[i] = bytes([byte])
        self.use(np.array([score for _, score in pieces]))

    def use(self, scores: np.ndarray) -> None:
        """Encode with these log scores from now on."""
        self.scores = scores
        self.unknown = scores[list(self.held.values())].min() - UNKNOWN_PENALTY
        self.words = WordIds(self.segment, WORDS_HELD)

    @cached_property
    def trie(self) -> DoubleArray:
        """The pieces as a trie; only encoding needs it."""
        return DoubleArray.build(self.held)

    @classmethod
    @cache
    def load(cls, model_file: str) -> Unigram:
        """Read pieces and scores from a SentencePiece model file, once per process."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids = [], np.zeros(256, np.int64)
        for i in range(model.get_piece_size()):
            usable = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
            pieces.append((model.id_to_piece(i).encode().replace(MARKER, b" ") if usable else b"", model.get_score(i)))
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        return cls(pieces, byte_ids)

    @classmethod
    @lru_cache(maxsize=1)
    def scored(cls, model_file: str, scores: bytes) -> Unigram:
        """The pieces of a model file with other log scores (64-bit floats by id)."""
        original = cls.load(model_file)
        trie, model = original.trie, copy(original)
        model.trie = trie  # built once, whatever the scores
        model.use(np.frombuffer(scores))
        return model

    def matches(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, piece) of every piece found in ``text``, and of unknown characters (piece -1).

        ``ends`` is where the word of each position ends.  All positions walk
        down the trie together, one byte at a time.
        """
        trie, starts = self.trie, np.flatnonzero((text & 0xC0) != 0x80)
        lead = text[starts]
        width = np.minimum(1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), ends[starts] - starts)
        lone = np.zeros(len(starts), bool)
        found, number, state = [], np.arange(len(starts)), np.zeros(len(starts), np.int32)
        depth = 0
        while len(number):
            number, state = (a[starts[number] + depth < ends[starts[number]]] for a in (number, state))
            after = trie.base[state] + text[starts[number] + depth]
            right = trie.check[after] == state
            number, state = number[right], after[right]
            depth += 1
            piece = trie.value[state]
            whole = piece >= 0
            found.append((starts[number[whole]], np.full(int(whole.sum()), depth), piece[whole]))
            lone[number[whole & (width[number] == depth)]] = True
        found.append((starts[~lone], width[~lone], np.full(int((~lone).sum()), -1)))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the best segmentation of each word: (order, all ids, number of ids per word).

        Words are cut side by side: the best way to reach the first byte of
        every word, then the second, and so on.
        """
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(sizes)
        begins = np.repeat(word_ends - sizes, sizes)
        start, length, piece = self.matches(text, np.repeat(word_ends, sizes))
        score = np.where(piece >= 0, self.scores[piece], self.unknown)
        last = start + length - 1  # paths are kept by the last byte that they cover
        order = np.lexsort((start, last, last - begins[start]))
        start, last, piece, score = start[order], last[order], piece[order], score[order]
        first = start == begins[start]
        best, back = np.zeros(len(text)), np.zeros(len(text), np.int64)
        rounds = np.r_[np.flatnonzero(np.diff(last - begins[start], prepend=-1)), len(start)]
        for a, b in zip(rounds[:-1].tolist(), rounds[1:].tolist(), strict=True):
            total = np.where(first[a:b], 0.0, best[start[a:b] - 1]) + score[a:b]
            heads = np.flatnonzero(np.diff(last[a:b], prepend=-1))
            top = np.maximum.reduceat(total, heads)
            best[last[a + heads]] = top
            winners = np.flatnonzero(total == np.repeat(top, np.diff(np.r_[heads, b - a])))[::-1]
            back[last[a + winners]] = a + winners  # of equal paths the longest last piece stays
        out = np.full(len(text), -1, np.int32)
        at = word_ends - 1
        while len(at):
            step = back[at]
            known = piece[step] >= 0
            out[start[step[known]]] = piece[step[known]]
            odd = step[~known]
            for i in range(4):
                byte = start[odd][start[odd] + i <= last[odd]] + i
                out[byte] = self.byte_ids[text[byte]]
            at = start[step] - 1
            at = at[~first[step]]
        used = out >= 0
        return np.arange(len(words)), out[used], np.add.reduceat(used, word_ends - sizes, dtype=np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids per text)."""
        found = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        for some in in_groups(texts):
            found.append(self.words.texts([words_of(text) for text in some]))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids of one text."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


def log_scores(docs: DataFrame, model_file: str, text_col: str = "text") -> bytes:
    """Log scores of the pieces of a model file (64-bit floats by id), from their counts over all texts.

    A piece that never occurs counts as half a one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)

        def merge(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids = model.encode([word[1:].decode() for word in words], num_threads=1)  # the model puts one blank before
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.arange(len(words)), np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths

        merged, counts = WordIds(merge, WORDS_HELD), np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            for texts in in_groups(batch.column(0).to_pylist()):
                ids, _ = merged.texts([words_of(text) for text in texts])
                counts += np.bincount(ids, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    from sentencepiece import SentencePieceProcessor

    counts = np.full(SentencePieceProcessor(model_file=model_file).get_piece_size(), 0.5)
    counted = docs.select(utf8(text_col).alias("text")).mapInArrow(count, "piece long, n long")
    for piece, n in counted.groupBy("piece").agg(F.sum("n")).collect():  # one row per piece at most
        counts[piece] = n
    return np.log(counts / counts.sum()).tobytes()


def encode_column(text: str | Column, model_file: str, scores: bytes | None = None) -> Column:
    """Piece ids of each text, as an array of ints; without ``scores``, those of the model file count."""

    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Unigram.scored(model_file, scores) if scores else Unigram.load(model_file)
        for batch in texts:
            ids, counts = model.encode(batch.to_pylist())
            yield pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))

    return F.arrow_udf(apply, T.ArrayType(T.IntegerType()))(utf8(text))


def decode_column(ids: str | Column, model_file: str) -> Column:
    """The text of each array of piece ids."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Unigram.load(model_file)
        for batch in batches:
            yield pa.array([model.decode(row.values.to_numpy()) for row in batch], pa.binary())

    decoded = F.arrow_udf(apply, T.BinaryType())(F.coalesce(ids, F.array().cast("array<int>")))
    return decoded.cast("string")


def round_trip_column(text: str | Column, model_file: str, scores: bytes) -> Column:
    """Piece ids of each text, and whether decoding them gives the text again (with markers as blanks)."""

    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Unigram.scored(model_file, scores)
        for batch in texts:
            plain = batch.to_pylist()
            ids, counts = model.encode(plain)
            ends = np.r_[0, np.cumsum(counts)]
            restored = [
                model.decode(ids[a:b]) == text.replace(MARKER, b" ")
                for a, b, text in zip(ends[:-1].tolist(), ends[1:].tolist(), plain, strict=True)
            ]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    return F.arrow_udf(apply, "struct<piece_ids: array<int>, restored: boolean>")(utf8(text))


def with_piece_ids(docs: DataFrame, model_file: str, text_col: str = "text", out: str = "piece_ids") -> DataFrame:
    """The documents with the piece ids of their texts as column ``out``, by log scores from the same texts."""
    return docs.withColumn(out, encode_column(text_col, model_file, log_scores(docs, model_file, text_col)))


def piece_round_trip(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document and whether decoding them gives its text again."""
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, source_dir)
    coded = docs.select("doc_id", round_trip_column("text", model_file, log_scores(docs, model_file)).alias("coded"))
    return coded.select("doc_id", F.size("coded.piece_ids").alias("n_pieces"), "coded.piece_ids", "coded.restored")
