"""Places of pattern matches in texts, found with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<rank:int,start:int,end:int,kind:string,value:string,before:string>"
NONE = f"CAST(array() AS array<{SPAN}>)"


def find_spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, sign: str = "") -> Column:
    """The leftmost non-overlapping matches of ``pattern``, in order, as an array of ``SPAN``.

    ``start`` and ``end`` (exclusive) count characters, ``value`` is the text
    of ``group`` and ``before`` the last characters before the match.  Every
    match holds ``sign``, so texts without it need no search.  The text
    between the matches is cut out by the same pattern, so adding up lengths
    gives the places.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["between"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(
            F.lit(rank).alias("rank"),
            start.alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            part["value"].alias("value"),
            F.right(part["between"], F.lit(12)).alias("before"),
        )
        added = F.when(part["match"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), added.cast(f"array<{SPAN}>").alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.expr(NONE).alias("spans"))
    found = F.aggregate(parts, begin, add, lambda state: state["spans"])
    return F.when(F.contains(text, F.lit(sign)) & text.rlike(pattern), found).otherwise(F.expr(NONE))


def listed(spans: str | Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of the others."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    )


def not_within(spans: Column, others: Column) -> Column:
    """The spans that none of the others covers whole."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]))
    )
