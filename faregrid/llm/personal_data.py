"""Personal data: candidate spans, boosted trees and calibrated thresholds.

Strict patterns with checks (Luhn digits, address parts) find the well-formed
cases.  Loose generators propose further spans, which may overlap: anything
around an ``@``, any long run of digits and separators.  Boosted trees judge
each candidate by its form and by what stands before it.  They learn from the
corpus itself: well-formed spans rewritten so that the strict patterns miss
them, each in its real context, are positive; candidates that touch no
well-formed span are negative.  Per generator, the lowest score that
reaches the wanted precision on the held-out candidates of all documents
selects redactions; if none does, that generator adds nothing.  However often
a candidate is repeated, it counts once.

Texts are only touched by Spark expressions; the trees become one as well.
Null texts count as empty and stay null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.boosting import BoostedTrees, fit
from faregrid.llm.spans import find_spans, listed, not_within
from faregrid.llm.texts import documents

#: Well-formed kinds: kind, pattern, a character in every match, check of the span ``s`` as SQL.  A match may start where the last one ended
#: (\G) or where no run of its characters is under way, which is where the leftmost match starts anyway.
STRICT = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    (
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        ".",
        """forall(split(s.value, '[.]'), p -> char_length(trim(LEADING '0' FROM p)) <= 3
            AND int(concat('0', right(trim(LEADING '0' FROM p), 3))) <= 255)""",
    ),
    (
        "card",
        r"[0-9]++(?:[\x20-][0-9]++)*+",
        "",
        "char_length(regexp_replace(s.value, '[^0-9]', '')) BETWEEN 13 AND 19 AND luhn_check(regexp_replace(s.value, '[^0-9]', ''))",
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        "char_length(regexp_replace(s.value, '[^0-9]', '')) BETWEEN 9 AND 15",
    ),
)
#: Generators of candidates: kind, pattern, a character in every match.
LOOSE = (
    (
        "address",
        r"""(?:\G|(?<![^\s@,;:<>()\[\]="|]))[^\s@,;:<>()\[\]="|]++@(?:\[[0-9A-Fa-f:.]++\]|[\p{L}\p{M}\p{N}_-]++(?:\.[\p{L}\p{M}\p{N}_-]++)*+)""",
        "@",
    ),
    ("number", r"(?:\+|\((?=[0-9]{1,5}\)))?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+", ""),
)
#: How well-formed spans ``s`` are written elsewhere: kind, generator that proposes the other form, the form as SQL.
REWRITTEN = (
    ("phone", "number", "substr(s.value, 2)"),
    ("phone", "number", "regexp_replace(s.value, '^[+][0-9]+[ .-]*', '')"),
    ("phone", "number", "regexp_replace(substr(s.value, 2), '[^0-9]+', '.')"),
    ("card", "number", "regexp_replace(regexp_replace(s.value, '[^0-9]', ''), '([0-9]{4})(?=[0-9])', '$1.')"),
    ("email", "address", "concat(translate(substring_index(s.value, '@', 1), 'aeiou', 'äéíöü'), '@', substring_index(s.value, '@', -1))"),
)
#: What the trees may ask about a candidate ``s``, as SQL.
FEATURES = {
    "size": "char_length(s.value)",
    "digits": "char_length(regexp_replace(s.value, '[^0-9]', ''))",
    "dots": "char_length(regexp_replace(s.value, '[^.]', ''))",
    "gaps": "char_length(regexp_replace(s.value, '[^ ()-]', ''))",
    "letters": "char_length(regexp_replace(s.value, '[^A-Za-z]', ''))",
    "plus": "int(startswith(s.value, '+'))",
    "generator": "s.rank",
    "after_letter": "int(s.before RLIKE '[A-Za-z0-9]$')",
    "after_sign": "int(s.before RLIKE '[:=#/\"][ ]?$')",
    "after_space": "int(s.before RLIKE '(^| )$')",
}


@dataclass(frozen=True)
class Selector:
    """Trees and, per generator, the least log-odds that select a candidate."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row as ``doc``, with its well-formed spans (``strict``) and candidates with features (``loose``)."""
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    found = [find_spans(text, pattern, kind, rank, sign=sign) for rank, (kind, pattern, sign, _) in enumerate(STRICT)]
    proposed = [find_spans(text, pattern, kind, len(STRICT) + i, sign=sign) for i, (kind, pattern, sign) in enumerate(LOOSE)]
    checks = " ".join(f"WHEN {rank} THEN {check}" for rank, (*_, check) in enumerate(STRICT))
    features = ", ".join(f"'{name}', double({sql})" for name, sql in FEATURES.items())
    return (
        docs.select(F.struct("*").alias("doc"))
        .select("doc", F.concat(*found).alias("found"), F.concat(*proposed).alias("proposed"))
        .select("doc", F.expr(f"filter(found, s -> CASE s.rank {checks} END)").alias("strict"), "proposed")
        .select("doc", "strict", F.expr(f"transform(proposed, s -> named_struct('span', s, {features}))").alias("loose"))
    )


def whole_match(pattern: str) -> Callable[[Column], Column]:
    """Whether the whole value of a span matches."""
    return lambda span: span["value"].rlike(f"^(?:{pattern})$")


def examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled candidates (value, positive, features) to learn from."""
    generators = {kind: (len(STRICT) + i, pattern) for i, (kind, pattern, _) in enumerate(LOOSE)}
    rewritten = []
    for kind, generator, form in REWRITTEN:
        rank, pattern = generators[generator]
        spans = F.expr(
            f"""transform(filter(strict, s -> s.kind = '{kind}'), s -> named_struct(
                'rank', {rank}, 'start', s.start, 'end', s.end, 'kind', '{generator}', 'value', {form}, 'before', s.before))"""
        )
        rewritten.append(F.filter(spans, whole_match(pattern)))
    features = ", ".join(f"'{name}', double({sql})" for name, sql in FEATURES.items())
    touches = "exists(strict, o -> c.span.start < o.end AND o.start < c.span.end)"
    rows = with_spans(docs, text_col).select("strict", "loose", F.concat(*rewritten).alias("rewritten"))
    labelled = F.expr(
        f"""concat(
            transform(rewritten, s -> named_struct('c', named_struct('span', s, {features}), 'positive', true)),
            transform(filter(loose, c -> NOT {touches}), c -> named_struct('c', c, 'positive', false)))"""
    )
    return rows.select(F.explode(labelled).alias("row")).select(
        "row.c.span.value", "row.positive", *(f"row.c.{name}" for name in FEATURES)
    )


def fit_selector(
    docs: DataFrame,
    text_col: str = "text",
    precision: float = 0.97,
    max_candidates: int = 20_000,
    sample_documents: int = 100_000,
) -> Selector:
    """Fit trees on a bounded sample and their thresholds on all documents.

    The trees see at most ``max_candidates`` different candidates, chosen by a
    hash of their text, from about ``sample_documents`` random documents.  A
    third of all different candidates is held out for the thresholds; of those
    only counts per score leave the executors.
    """
    sampled = docs.sample(sample_documents / max(docs.count(), sample_documents), seed=0)
    place, held_out = F.xxhash64("value"), F.expr("pmod(xxhash64(value), 3) = 2")
    sample = (
        examples(sampled, text_col)
        .where(~held_out)
        .groupBy(place.alias("place"), "positive", "generator")
        .agg(F.min(F.struct(*(name for name in FEATURES if name != "generator"))).alias("form"))
        .select("place", "positive", "generator", "form.*")
        .orderBy("place", "positive", *FEATURES)
        .limit(max_candidates)
        .collect()
    )
    rows = {f"c.{name}": np.array([row[name] for row in sample], float) for name in FEATURES}
    trees = fit(rows, np.array([row["positive"] for row in sample], bool))
    # in hundredths, rounded down; a candidate in several contexts counts by its least favourable score
    score = F.floor(F.expr(f"100 * ({trees.sql()})"))
    counts = (
        examples(docs, text_col)
        .where(held_out)
        .select("positive", "generator", place.alias("place"), F.struct(*FEATURES).alias("c"))
        .select("positive", "generator", "place", score.alias("score"))
        .groupBy("positive", "generator", "place")
        .agg(F.expr("IF(positive, min(score), max(score))").alias("score"))
        .groupBy("generator", "score")
        .agg(F.count_if("positive").alias("right"), F.count("*").alias("n"))
        .orderBy(F.desc("score"))
        .collect()
    )
    thresholds = []
    for i in range(len(LOOSE)):
        least, right, n = float("inf"), 0, 0
        for row in counts:
            if row["generator"] == len(STRICT) + i:
                right, n = right + row["right"], n + row["n"]
                if right >= precision * n:
                    least = row["score"] / 100
        thresholds.append(least)
    return Selector(trees, tuple(thresholds))


def find_personal_data(docs: DataFrame, selector: Selector, text_col: str = "text") -> DataFrame:
    """Every row as ``doc``, with its well-formed spans (``strict``) and those with selected candidates (``all``).

    Both are ordered by kind, then by start.  A candidate that lies within a
    span found before it adds nothing; one that reaches beyond stands beside it.
    """
    rows = with_spans(docs, text_col)
    spans = F.col("strict")
    for i, threshold in enumerate(selector.thresholds):
        if threshold < float("inf"):
            chosen = f"c.generator = {len(STRICT) + i} AND {selector.trees.sql()} >= {threshold!r}D"
            added = F.expr(f"transform(filter(loose, c -> {chosen}), c -> c.span)")
            rows = rows.withColumn(f"added{i}", not_within(added, spans))
            spans = F.concat(spans, f"added{i}")
    return rows.select("doc", "strict", spans.alias("all"))


def redact(docs: DataFrame, selector: Selector, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each span of personal data replaced by its kind, such as ``[email]``."""
    text = F.col("doc").getField(text_col)
    found = find_personal_data(docs, selector, text_col)
    sorted_spans = F.array_sort(
        F.transform("all", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def cut(state: Column, span: Column) -> Column:
        clear = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(
            span["start"] >= state["at"], F.concat(state["parts"], F.array(clear, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        ).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
    clean = F.aggregate(
        sorted_spans,
        begin,
        cut,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text))),
    )
    redacted = F.when(F.size("all") > 0, clean).otherwise(text)
    return found.select(F.col("doc").withField(text_col, redacted).alias("doc")).select("doc.*")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, with a selector fitted on the same documents."""
    docs = documents(spark, source_dir).select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs, fit_selector(docs)).select(
        "doc.doc_id",
        *(count(kind) for kind, *_ in STRICT),
        F.sha2(listed("strict"), 256).alias("base_sha256"),
        listed("all").alias("spans"),
    )
