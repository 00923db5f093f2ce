"""Token-id files: one zstandard frame per document and a seek table at the end.

A file holds, in ascending document id:

* one zstandard frame per document: its token ids, little-endian unsigned 32-bit,
* a skippable frame with the documents' ids, little-endian signed 64-bit,
* a skippable frame with the seek table of the public seekable format: per
  frame its compressed size, plain size and the low half of the XXH64 of its
  content, then the number of frames, a flag byte and a magic number.

Any zstandard tool can unpack a file; a reader that wants a few documents
reads the tail, then only their frames, and checks each against its checksum.

A folder of files has a manifest, written last and only with the files of
tasks that succeeded, so a retried or lost task leaves no document twice.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.llm.texts import documents, tokenizer_file
from faregrid.llm.word_ids import WordIds, in_groups
from faregrid.sources.tables import work_dir

SKIPPABLE, SEEK_TABLE, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80  # flag of the seek table: entries carry a checksum
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])

BLANKS = " \t\n\r\x0b\x0c\x85\xa0  -     　"
#: Byte-level tokenizers never join a letter and the white space after it, so texts may be cut there.
CUTS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
#: The same cuts, at blanks only, for texts in which no white space stands before a blank or at the end.
PLAIN_CUTS = re.compile(" ?[^ ]+")
NOT_PLAIN = re.compile(r"\s(?: |$)")
JOINABLE = re.compile(f" [^{BLANKS}](?:.*[^{BLANKS}])?", re.DOTALL)  # from a blank to a letter


class ByteLevelWords:
    """Encodes words with a byte-level tokenizer file."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        bytes_of = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        special = self.tokenizer.get_added_tokens_decoder()  # their names in a text become their ids
        if any(set(token.content) & set(BLANKS) or token.lstrip or token.rstrip for token in special.values()):
            raise ValueError("special tokens that reach over white space are not supported")
        bytes_of |= {i: len(token.content.encode()) for i, token in special.items()}
        self.sizes = np.zeros(max(bytes_of) + 1, np.int64)
        self.sizes[list(bytes_of)] = list(bytes_of.values())
        self.words = WordIds(self.encode_words, limit=1_200_000)

    @classmethod
    @cache
    def load(cls, file: str) -> ByteLevelWords:
        return cls(file)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order, ids, ids per word).  Words that may follow each other go through the tokenizer as one text."""
        joinable = np.fromiter((JOINABLE.fullmatch(word) is not None for word in words), bool, len(words))
        alone, together = np.flatnonzero(~joinable), np.flatnonzero(joinable)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone.tolist()], add_special_tokens=False)]
        ids, lengths = [np.array(x, np.int32) for x in found], [np.array(list(map(len, found)), np.int64)]
        for a in range(0, len(together), 20_000):
            part = [words[i] for i in together[a : a + 20_000].tolist()]
            joined = self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids
            ids.append(np.array(joined, np.int32))
            word_ends = np.cumsum(np.fromiter(map(len, map(str.encode, part)), np.int64, len(part)))
            ends = np.searchsorted(np.cumsum(self.sizes[ids[-1]]), word_ends) + 1
            lengths.append(np.diff(ends, prepend=0))
        return np.r_[alone, together], np.concatenate([np.empty(0, np.int32), *ids]), np.concatenate(lengths)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, the same as the tokenizer gives for the whole text."""
        for some in in_groups(texts):
            ids, counts = self.words.texts([(CUTS if NOT_PLAIN.search(t) else PLAIN_CUTS).findall(t) for t in some])
            yield from np.split(ids, np.cumsum(counts)[:-1])


def skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


class TokenFileWriter:
    """Writes documents to one file; ``close`` adds the ids and the seek table."""

    def __init__(self, path: str, level: int = 1):
        store, local = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(local), recursive=True)
        self.out = store.open_output_stream(local, compression=None)
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        plain = ids.astype("<u4").tobytes()
        packed = self.packer.compress(plain)
        self.out.write(packed)
        self.doc_ids.append(doc_id)
        self.entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        self.out.write(skippable(SKIPPABLE, np.array(self.doc_ids, "<i8").tobytes()))
        footer = np.array([(len(self.entries), CHECKSUMS, SEEK_MAGIC)], FOOTER).tobytes()
        self.out.write(skippable(SEEK_TABLE, np.array(self.entries, ENTRY).tobytes() + footer))
        self.out.close()


class TokenFile:
    """Reads documents of one file; opening it reads only the tail."""

    def __init__(self, path: str):
        store, local = fs.FileSystem.from_uri(path)
        self.source = store.open_input_file(local)
        size = self.source.size()
        footer = np.frombuffer(self.source.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEK_MAGIC:
            raise ValueError(f"{path} has no seek table")
        frames = int(footer["frames"])
        table = size - FOOTER.itemsize - frames * ENTRY.itemsize
        self.entries = np.frombuffer(self.source.read_at(frames * ENTRY.itemsize, table), ENTRY)
        self.doc_ids = np.frombuffer(self.source.read_at(8 * frames, table - 8 - 8 * frames), "<i8")
        self.offsets = np.r_[0, np.cumsum(self.entries["packed"], dtype=np.int64)]
        self.starts = np.r_[0, np.cumsum(self.entries["plain"], dtype=np.int64)] // 4  # ids before each document
        self.unpacker = zstandard.ZstdDecompressor()

    def frame(self, i: int) -> bytes:
        """The ids of the i-th document, as little-endian unsigned 32-bit numbers."""
        plain = self.unpacker.decompress(self.source.read_at(int(self.entries["packed"][i]), int(self.offsets[i])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"frame {i} does not match its checksum")
        return plain

    def read(self, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
        """Token ids of the wanted documents that this file holds."""
        wanted = np.flatnonzero(np.isin(self.doc_ids, np.fromiter(doc_ids, np.int64)))
        return {int(self.doc_ids[i]): np.frombuffer(self.frame(i), "<u4") for i in wanted.tolist()}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them in ascending id order under ``path``, with ``end_id`` after each.

    A null text counts as empty.  Each task writes one file of a range of ids;
    an empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, count = ByteLevelWords.load(tokenizer), None, 0
        name = f"{path}/ids-{uuid.uuid4().hex}.zst"
        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            writer = writer or TokenFileWriter(name)
            for doc_id, ids in zip(doc_ids, words.encode(texts), strict=True):
                writer.add(doc_id, np.append(ids, end_id))
                count += len(ids) + 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [writer.doc_ids[0]], "n_ids": [count]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, "file string, first_id long, n_ids long").write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of all documents: ids as packed bytes, start counts the ids of all documents before."""
    manifest = spark.read.schema("file string, first_id long, n_ids long").parquet(f"{path}/manifest")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                file = TokenFile(name)
                for a in range(0, len(file.doc_ids), 1000):
                    some = range(a, min(a + 1000, len(file.doc_ids)))
                    columns = [file.doc_ids[a : some.stop], file.starts[a : some.stop] + start, [file.frame(i) for i in some]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "ids"])

    return files.repartition(max(manifest.count(), 1), "file").mapInArrow(read, "doc_id long, start long, ids binary")


def token_digest(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token-id files, read them back and describe each document's ids."""
    path = work_dir(spark, "token-ids")
    write_token_files(documents(spark, source_dir), path, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
