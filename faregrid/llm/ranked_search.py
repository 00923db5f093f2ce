"""Ranked lexical search: the best documents for each of a set of queries, term at a time.

One pass over the texts notes how often each query term stands in each
document.  From these notes come the statistics of the whole corpus, and then
every task scores its own documents.  For a query it takes the rarest term
first and opens an accumulator for each document that holds it.  Once the terms
that are left cannot lift a new document to the k-th best score so far, no more
accumulators are opened; those that can still reach it go on to exact scores.
The best documents of all tasks are merged per query.

The score is a sum over the query's terms, repeats included, in whole numbers:
weight * ((10^9 * tf) div (1000 * tf + 12 * m)), where the weight falls with
the number of documents that hold the term and m grows with the document's
length.  Equal scores are ordered by ascending id.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case.  Null and empty texts have none: as documents they are not counted,
as queries they find nothing.  Documents without an id count in the statistics
but are never found.  Rows that share an id are scored one by one.  Queries may
repeat; each is answered.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import documents, stored, utf8
from faregrid.operators.topk import top_k_per_group

#: Letters in lower case, and a blank for each byte that no term holds.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Queries are answered in blocks of at most so many terms, which every task holds in memory.
BLOCK_TERMS = 200_000
#: Documents that a task scores side by side.
SCORED_DOCS = 50_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Query:
    number: int
    item_id: object
    terms: Counter


def query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Query]]:
    """The queries in blocks of a bounded number of terms."""
    block, size = [], 0
    for number, (item_id, text) in enumerate(items.select(id_col, utf8(text_col)).toLocalIterator()):
        terms = Counter(terms_of(bytes(text)))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(Query(number, item_id, terms))
        size += len(terms)
    if block:
        yield block


def term_counts(docs: DataFrame, codes: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n_terms, codes, counts): how often each term of ``codes`` stands in each document that has terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                sizes.append(len(words))
                known = Counter(map(codes.get, words))
                known.pop(None, None)
                found.append(known)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = [np.fromiter((x for known in found for x in part(known)), np.int32) for part in (dict.keys, dict.values)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in flat]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n_terms", "codes", "counts"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    counted = texts.mapInArrow(count, "id long, n_terms long, codes array<int>, counts array<int>")
    return counted.where("n_terms > 0")


class Scorer:
    """Finds the ``k`` best documents of every query among those it is given, batch by batch."""

    def __init__(self, queries: list[list[tuple[int, int]]], k: int):
        """``queries``: per query its terms as (code, factor of a document's share), the rarest first."""
        self.queries, self.k = queries, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]  # scores and ids

    def add(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> None:
        """Score documents: their ids, length factors, numbers of different terms, and these terms with their counts."""
        doc = np.repeat(np.arange(len(ids)), sizes)
        counts = counts.astype(np.int64)
        shares = 1_000_000_000 * counts // (1000 * counts + 12 * lengths[doc])
        order = np.argsort(codes, kind="stable")
        codes, doc, shares = codes[order], doc[order], shares[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        ends = np.r_[starts[1:], len(codes)]
        postings = {
            code: (doc[a:b], shares[a:b], top)
            for code, a, b, top in zip(
                codes[starts].tolist(), starts.tolist(), ends.tolist(),
                np.maximum.reduceat(shares, starts).tolist() if len(starts) else [], strict=True,
            )
        }
        for number, query in enumerate(self.queries):
            held = [(*postings[code], factor) for code, factor in query if code in postings]
            found, scores = self.search(held, len(ids), self.best[number][0])
            self.keep(number, ids[found], scores)

    def search(self, terms: list[tuple], size: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best, and their exact scores; ``known`` are the best scores so far."""
        bounds = [factor * top for *_, top, factor in reversed(terms)]
        left = np.cumsum([0, *bounds])[-2::-1].tolist()  # what the terms after each one can add
        scores, some = np.zeros(size, np.int64), None
        for (docs, shares, _, factor), after in zip(terms, left, strict=True):
            if some is None:
                scores[docs] += factor * shares
                lowest = self.lowest(np.r_[known, scores[scores > 0]])
                if after < lowest:  # a document that no term has met yet cannot get there any more
                    some = np.flatnonzero(scores)
            else:
                at = np.searchsorted(docs, some)
                met = np.flatnonzero(docs[np.minimum(at, len(docs) - 1)] == some)
                scores[some[met]] += factor * shares[at[met]]
                lowest = self.lowest(np.r_[known, scores[some]])
            if some is not None:
                some = some[scores[some] + after >= lowest]
        some = np.flatnonzero(scores) if some is None else some
        return some, scores[some]

    def lowest(self, scores: np.ndarray) -> int:
        """The k-th best score, or 0 if there are fewer."""
        return int(np.partition(scores, -self.k)[-self.k]) if len(scores) >= self.k else 0

    def keep(self, number: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.r_[self.best[number][0], scores], np.r_[self.best[number][1], ids]
        top = np.lexsort((ids, -scores))[: self.k]
        self.best[number] = scores[top], ids[top]


def flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and sizes of a column of lists."""
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


def answer(counted: DataFrame, queries: list[Query], codes: dict[bytes, int], k: int) -> DataFrame:
    """(number, id, score) of the best documents of each task for a block of queries."""
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    held = dict(counted.select(F.explode("codes").alias("code")).groupBy("code").count().collect())  # a block's terms
    weights = {code: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for code, n in held.items()}
    rarest_first = [
        sorted(
            ((codes[t], times * weights[codes[t]]) for t, times in query.terms.items() if codes[t] in held),
            key=lambda term: held[term[0]],
        )
        for query in queries
    ]
    numbers = np.array([query.number for query in queries])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, waiting = Scorer(rarest_first, k), []

        def work() -> None:
            ids, length, codes, counts = (
                pa.concat_arrays([batch.column(i) for batch in waiting]) for i in range(4)
            )
            found, sizes = flat(codes)
            scorer.add(ids.to_numpy(), 75 + 25 * length.to_numpy() * n_docs // n_terms, sizes, found, flat(counts)[0])
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SCORED_DOCS:
                work()
        if waiting:
            work()
        sizes = [len(ids) for _, ids in scorer.best]
        columns = [np.repeat(numbers, sizes), *(np.concatenate([best[i] for best in scorer.best]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "id", "score"])

    return counted.where("id IS NOT NULL").mapInArrow(score, "number long, id long, score long")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item id, rank, id, score) of the ``k`` best documents with a score above 0 for each query of ``items``.

    Every block of queries takes one pass over the texts.
    """
    spark = docs.sparkSession
    kind = items.schema[item_id_col].dataType
    answers = spark.createDataFrame([], f"{item_id_col} {kind.simpleString()}, rank int, {id_col} long, score long")
    for queries in query_blocks(items, item_id_col, item_text_col):
        codes = {term: code for code, term in enumerate(dict.fromkeys(t for query in queries for t in query.terms))}
        counted = stored(term_counts(docs, codes, id_col, text_col), "term-counts")
        best = top_k_per_group(answer(counted, queries, codes, k), ["number"], [F.desc("score"), F.asc("id")], k)
        names = spark.createDataFrame([(q.number, q.item_id) for q in queries], f"number long, name {kind.simpleString()}")
        found = best.join(names, "number").select(
            F.col("name").alias(item_id_col), "rank", F.col("id").alias(id_col), "score"
        )
        answers = answers.unionByName(stored(found, "ranked-documents"))
    return answers


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item."""
    return search(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
