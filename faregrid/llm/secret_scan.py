"""Secret scans: patterns of known secrets, and random strings told by character models.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples.  A long token with
letters and digits counts as a secret if it is likelier under the first: the
mean log-likelihood ratio of its character pairs is over a threshold.

Everything runs as Spark expressions; the trained model is an array of at most
67 x 67 numbers.  Null texts count as empty.  Without samples of both kinds
every ratio is 0 and only the patterns find secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.spans import apart_from, find_spans, listed
from faregrid.llm.texts import documents

#: Known forms of secrets: kind, pattern, group that holds the secret, its least length.
KNOWN = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long tokens with a letter and a digit.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
#: Ordinary identifiers: long words without digits.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{10,}(?![A-Za-z0-9+/_=-])"
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"


def known_secrets(text: Column) -> Column:
    """Spans of all known forms, by start, then in the order of ``KNOWN``."""
    found = F.concat(*(find_spans(text, pattern, kind, rank, group) for rank, (kind, pattern, group, _) in enumerate(KNOWN)))
    least = F.array(*(F.lit(size) for *_, size in KNOWN))
    return by_start(F.filter(found, lambda s: F.char_length(s["value"]) >= F.get(least, s["rank"])))


def by_start(spans: Column) -> Column:
    """Sorted by start, then rank."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("first"), s["rank"].alias("second"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples (value, secret) from all texts: known secrets, and ordinary identifiers."""
    text = F.coalesce(text_col, F.lit(""))
    secrets = F.transform(known_secrets(text), lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("secret")))
    ordinary = F.transform(
        F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)),
        lambda value: F.struct(value.alias("value"), F.lit(False).alias("secret")),
    )
    return docs.select(F.explode(F.concat(secrets, ordinary)).alias("sample")).select("sample.*")


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character after another, from samples (value, secret).

    Entry ``len(ALPHABET) * a + b`` is for character b after character a.  Only
    the counts of character pairs leave the executors.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))
    counted = (
        samples.where("char_length(value) > 1").select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair").count()
    )
    size = len(ALPHABET)
    counts = {True: [[1.0] * size for _ in ALPHABET], False: [[1.0] * size for _ in ALPHABET]}
    seen = set()
    for secret, pair, count in counted.collect():
        if pair[0] in ALPHABET and pair[1] in ALPHABET:
            counts[secret][ALPHABET.index(pair[0])][ALPHABET.index(pair[1])] += count
            seen.add(secret)
    if len(seen) < 2:
        return [0.0] * size * size
    return [
        math.log(random / sum(random_row)) - math.log(ordinary / sum(ordinary_row))
        for random_row, ordinary_row in zip(counts[True], counts[False], strict=True)
        for random, ordinary in zip(random_row, ordinary_row, strict=True)
    ]


def log_ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of the character pairs of a token: over 0 is likelier random."""
    table = F.expr(f"array({', '.join(f'{ratio:.4f}D' for ratio in model)})")

    def code(place: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, place, F.lit(1))) - 1

    places = F.sequence(F.lit(1), F.char_length(value) - 1)
    total = F.aggregate(
        places, F.lit(0.0), lambda sum_, i: sum_ + F.get(table, (code(i) * len(ALPHABET) + code(i + 1)).cast("int"))
    )
    return total / (F.char_length(value) - 1)


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text", threshold: float = 0.0) -> DataFrame:
    """Every row as ``doc``, with the spans of ``known`` secrets and of ``all`` secrets, by start."""
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    tokens = F.filter(find_spans(text, TOKEN, "random", len(KNOWN)), lambda s: log_ratio(s["value"], model) > threshold)
    return (
        docs.select(F.struct("*").alias("doc"))
        .select("doc", known_secrets(text).alias("known"), tokens.alias("tokens"))
        .select("doc", "known", by_start(F.concat("known", apart_from(F.col("tokens"), F.col("known")))).alias("all"))
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, with character models trained on the strings of the same documents."""
    docs = documents(spark, source_dir).select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, train(labelled_strings(docs))).select(
        "doc.doc_id",
        *(count(kind) for kind, *_ in KNOWN),
        F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("all").alias("spans"),
    )
