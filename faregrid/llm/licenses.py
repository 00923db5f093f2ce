"""License scans: whole license wordings found by template markup.

A template is the wording of a license or notice in which
``<<beginOptional>>...<<endOptional>>`` may be absent and
``<<var;name="...";match=".{0,12}">>`` stands for up to that many words, or with
``[0-9]`` in place of the dot for as many numbers.  It is compiled into an
automaton over words: every path from its first to its last state spells one
accepted wording, so all mandatory words must be there, in order, with nothing
in between.  Besides, short key phrases are counted wherever they stand.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.texts import documents, per_text, utf8

#: Key phrases and the labels that they stand for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Bytes that separate words become blanks, A-Z become a-z.
TO_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)
#: Stands for any number in a template; no word contains its sign.
NUMBER = b"#"
MARKUP = re.compile(r"<<(beginOptional|endOptional|var);?([^>]*)>>")

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_phrases", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("phrase_labels", T.ArrayType(T.StringType())),
        T.StructField(
            "matches",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("label", T.StringType()),
                        T.StructField("first", T.LongType()),
                        T.StructField("end", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField("score", T.DoubleType()),
    ]
)


@dataclass
class Automaton:
    """States 0..n; from state i a word leads on, or a skip leads on without one."""

    label: str
    words: list[bytes | None]  # the word that leads from i to i + 1; None: any word, NUMBER: any number
    skips: dict[int, set[int]]  # where i leads without reading a word
    anchor: tuple[int, bytes]  # the state before the longest run of mandatory words, and the run
    anchor_reach: int  # the most words that can stand before the run

    def open(self, states: set[int]) -> set[int]:
        """The states and all that skips lead to."""
        found, new = set(states), list(states)
        while new:
            for state in self.skips.get(new.pop(), ()):
                if state not in found:
                    found.add(state)
                    new.append(state)
        return found

    def longest(self, words: list[bytes], start: int) -> int:
        """The end of the longest accepted wording that starts at word ``start``, or -1."""
        states, end = self.open({0}), -1
        for i in range(start, len(words) + 1):
            if len(self.words) in states:
                end = i
            if i == len(words) or not states:
                break
            here = words[i]
            accepted = (None, here, NUMBER if here.isdigit() else here)
            states = self.open({s + 1 for s in states if s < len(self.words) and self.words[s] in accepted})
        return end


def compile_template(label: str, template: str) -> Automaton:
    """Turn template markup into an automaton over words."""
    words: list[bytes | None] = []
    skips: dict[int, set[int]] = {}
    opened: list[int] = []
    runs: list[tuple[int, int]] = []  # mandatory runs: first and last state
    at = 0
    for mark in [*MARKUP.finditer(template), None]:
        literal = template[at : mark.start() if mark else len(template)].encode().translate(TO_WORDS).split()
        if literal and not opened:
            if runs and runs[-1][1] == len(words):
                runs[-1] = (runs[-1][0], len(words) + len(literal))
            else:
                runs.append((len(words), len(words) + len(literal)))
        words += literal
        if not mark:
            break
        at = mark.end()
        if mark[1] == "beginOptional":
            opened.append(len(words))
        elif mark[1] == "endOptional":
            skips.setdefault(opened.pop(), set()).add(len(words))
        else:
            kind, *bounds = re.search(r'match="(\.|\[0-9\])\{(\d+),(\d+)\}"', mark[2]).groups()
            least, most = map(int, bounds)
            begin = len(words)
            words += [None if kind == "." else NUMBER] * most
            for state in range(begin + least, begin + most):
                skips.setdefault(state, set()).add(begin + most)
    if opened or not runs:
        raise ValueError(f"template {label} has an open optional part or no mandatory words")
    first, last = max(runs, key=lambda run: run[1] - run[0])
    return Automaton(label, words, skips, (first, b" " + b" ".join(words[first:last]) + b" "), first)


@cache
def standard_templates() -> tuple[Automaton, ...]:
    """The templates that come with this package: ``label.txt``, further wordings ``label+wording.txt``."""
    files = sorted(resources.files(__package__).joinpath("templates").iterdir(), key=lambda file: file.name)
    return tuple(compile_template(file.name.removesuffix(".txt").split("+")[0], file.read_text()) for file in files)


def places(padded: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` (with a blank on both sides) stands in ``padded``."""
    found, word, seen = [], 0, 0
    at = padded.find(phrase)
    while at >= 0:
        word += padded.count(b" ", seen, at)
        seen = at
        found.append(word)
        at = padded.find(phrase, at + 1)
    return found


def scan(text: bytes, phrases: dict[str, str], templates: tuple[Automaton, ...]) -> tuple:
    """Key phrases and template matches of one text, as ``FOUND``."""
    words = text.translate(TO_WORDS).split()
    padded = b" " + b" ".join(words) + b" "
    starts, labels = [], set()
    for phrase, label in phrases.items():
        if at := places(padded, f" {phrase} ".encode()):
            starts += at
            labels.add(label)
    matches = []
    for template in templates:
        done = 0
        for anchor in places(padded, template.anchor[1]):
            for first in range(max(done, anchor - template.anchor_reach), anchor + 1):
                if (end := template.longest(words, first)) > anchor:
                    matches.append((template.label, first, end))
                    done = end
                    break
    in_license = set()
    for _, first, end in matches:
        in_license.update(range(first, end))
    score = len(in_license) / len(words) if words else 0.0
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(labels), matches, score


def license_column(text: str | Column = "text", phrases: dict[str, str] = PHRASES) -> Column:
    """``FOUND`` for each text; ``score`` is the share of its words inside template matches."""
    return per_text(lambda value: scan(value, phrases, standard_templates()), FOUND)(utf8(text))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key phrases, license labels and the share of license text of every document."""
    found = documents(spark, source_dir).select("doc_id", license_column().alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_phrases").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found.phrase_labels", "found.matches.label")), ",").alias("labels"),
        "found.score",
        "found.matches",
    )
