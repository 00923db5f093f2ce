"""Quality rules: decision lists learned from labelled text statistics.

Sequential covering learns short conjunctions of thresholds (``symbol_share >
0.4 AND mean_word <= 3``) that mark poor documents: a rule grows by the
condition with the largest information gain, is pruned on held-out rows, and
the rows it covers leave the training set before the next rule is learned.
The finished list is one ordered Spark conditional expression, so anyone can
read why a document goes.

Null or empty texts have no words and fail the base rule.  Without usable
labels the list is empty and only the base rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.texts import documents, per_text, utf8

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(ord("A"), ord("Z") + 1))

STATISTICS = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_distinct_words",
            "n_upper",
            "n_marks",
            "n_lines",
            "longest_word",
        )
    ]
)

#: What rules may test, as SQL over the statistics struct ``{s}``.
FEATURES = {
    "n_words": "{s}.n_words",
    "mean_word": "{s}.word_chars / greatest({s}.n_words, 1)",
    "symbol_share": "{s}.n_symbols / greatest({s}.word_chars, 1)",
    "dup_line_share": "{s}.n_dup_lines / greatest({s}.n_lines, 1)",
    "repeat_share": "{s}.n_repeat_words / greatest({s}.n_words, 1)",
    "distinct_share": "{s}.n_distinct_words / greatest({s}.n_words, 1)",
    "upper_share": "{s}.n_upper / greatest({s}.word_chars, 1)",
    "mark_share": "{s}.n_marks / greatest({s}.n_words, 1)",
    "longest_word": "{s}.longest_word",
}


def words_in_repeats(words: list[bytes], window: int = 8) -> int:
    """How many words lie in a ``window``-word sequence found twice or more in the text."""
    n = len(words)
    if n <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = np.zeros(n - window + 1, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n - window + 1 + i]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    edges = np.zeros(n + 1, np.int64)
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    np.subtract.at(edges, starts + window, 1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The counts of ``STATISTICS`` for one text; words are runs without ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        len(set(words)),
        len(text) - len(text.translate(None, UPPER)),
        len(text) - len(text.translate(None, MARKS)),
        len(lines),
        max(map(len, words), default=0),
    )


def statistics_column(text: str | Column = "text") -> Column:
    return per_text(text_statistics, STATISTICS)(utf8(text))


@dataclass(frozen=True)
class Condition:
    """``feature <= threshold`` or ``feature > threshold``."""

    feature: str
    above: bool
    threshold: float

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self, statistics: str) -> str:
        return f"({FEATURES[self.feature].format(s=statistics)}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    mask = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        mask &= condition.covers(rows)
    return mask


def best_condition(rows: dict[str, np.ndarray], poor: np.ndarray, cuts: int) -> tuple[float, Condition | None]:
    """The threshold with the largest first-order information gain for the poor rows."""
    positives, total = int(poor.sum()), len(poor)
    best, found = 0.0, None
    before = np.log2(positives / total)
    for feature, values in rows.items():
        distinct = np.unique(values)
        if len(distinct) < 2:
            continue
        middles = (distinct[1:] + distinct[:-1]) / 2
        thresholds = middles if len(middles) <= cuts else np.unique(np.quantile(middles, np.linspace(0, 1, cuts)))
        all_below = np.searchsorted(np.sort(values), thresholds, side="right")
        poor_below = np.searchsorted(np.sort(values[poor]), thresholds, side="right")
        for above, p, n in ((False, poor_below, all_below), (True, positives - poor_below, total - all_below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / n) - before), 0.0)
            i = int(np.argmax(gain))
            if gain[i] > best + 1e-9:
                best, found = float(gain[i]), Condition(feature, above, float(thresholds[i]))
    return best, found


def learn_rules(
    rows: dict[str, np.ndarray],
    poor: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.97,
    min_covered: int = 3,
    cuts: int = 256,
) -> list[Rule]:
    """Learn the ordered rules that mark poor rows.

    Every third row is held out: a grown rule loses its last conditions while
    that does not lower its (poor - good) / covered score there, and a rule
    that is not precise enough on all rows still uncovered ends the list.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    held_out = np.arange(len(poor)) % 3 == 2
    while len(rules) < max_rules:
        inside = left & ~held_out
        rule: Rule = ()
        while len(rule) < max_conditions and poor[inside].any() and not poor[inside].all():
            _, condition = best_condition({k: v[inside] for k, v in rows.items()}, poor[inside], cuts)
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.covers(rows)
        if not rule:
            break

        def worth(candidate: Rule) -> float:
            mask = covered(candidate, rows) & left & held_out
            return (2 * poor[mask].sum() - mask.sum()) / max(mask.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        mask = covered(rule, rows) & left
        if mask.sum() < min_covered or poor[mask].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~mask
    return rules


def verdict(rules: list[Rule], statistics: str = "statistics") -> Column:
    """The rules as one conditional expression: true keeps the document."""
    cases = " ".join(f"WHEN {' AND '.join(c.sql(statistics) for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END") if rules else F.lit(True)


def base_failed(statistics: str = "statistics") -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated 8-word sequences."""
    return F.expr(f"{statistics}.n_words < 20 OR 100 * {statistics}.n_repeat_words > 30 * {statistics}.n_words")


def fit_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = 20_000
) -> list[Rule]:
    """Learn rules from at most ``max_labelled`` labelled documents (label ``quality``: 1 good, 0 poor).

    The sample is chosen by a hash of the id; its bound is also what makes the
    broadcast of the chosen ids and the fit on one machine safe.
    """
    chosen = (
        labels.where("quality IN (0, 1)")
        .groupBy(F.col(id_col).alias("labelled_id"))
        .agg(F.min("quality").cast("int").alias("quality_label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("body"))
    measured = (
        texts.join(F.broadcast(chosen), F.col("text_id") == F.col("labelled_id"))
        .select("text_id", "quality_label", statistics_column("body").alias("statistics"))
        .where(~base_failed())
        .selectExpr(
            "text_id",
            "quality_label",
            *(f"double({sql.format(s='statistics')}) AS f_{name}" for name, sql in FEATURES.items()),
        )
        .toPandas()
        .sort_values("text_id")
    )
    if measured.empty:
        return []
    rows = {name: measured[f"f_{name}"].to_numpy() for name in FEATURES}
    return learn_rules(rows, measured["quality_label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Every document under ``doc``, with its ``statistics``, ``base_failed`` and ``kept``."""
    return (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("statistics", statistics_column(F.col("doc").getField(text_col)))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & verdict(rules))
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rule and the learned rules, columns unchanged."""
    return judge(docs, fit_rules(docs, labels)).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labels table."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return judge(docs, rules).selectExpr(
        "doc.doc_id",
        "statistics.n_words",
        "statistics.word_chars",
        "statistics.n_symbols",
        "statistics.n_dup_lines",
        "statistics.n_repeat_words",
        "base_failed",
        "kept",
    )
