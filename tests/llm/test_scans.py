"""License, secret and personal-data scans against plain regular expressions.

All credentials, addresses and numbers here are made up for the tests.
"""

import random
import re

import pytest

from faregrid.llm import licenses, personal_data, secret_scan
from faregrid.llm.boosting import fit
from faregrid.llm.spans import listed

SCHEMA = "known string, text string, doc_id long, strict int, all string"


def table(spark, texts: list):
    return spark.createDataFrame([("k", t, i, 1, "a") for i, t in enumerate(texts)], SCHEMA)


def scrambled(parts: list[str], count: int, seed: int) -> list:
    rnd = random.Random(seed)
    made = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25))) for _ in range(count)]
    return [*made, "", None, "7" * 30_000, "a" * 30_000 + "@", "1-" * 9000 + "1", "+1" + " 2" * 9000]


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_known_secrets_match_plain_search(spark):
    parts = ["password", "Secret", "token=", "API_key", "apikey", ": ", "='", '"', "abc", "0123456789abcdef", "AKIA", "ZX81QQ", " ", "é", "=", "\n"]
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    docs = table(spark, scrambled(parts, 400, 1))
    model = [0.0] * len(secret_scan.ALPHABET) ** 2
    for row in secret_scan.find_secrets(docs, model).select("doc.text", listed("known").alias("found"), listed("all").alias("every")).collect():
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, pattern, group, least) in enumerate(patterns)
            for m in re.finditer(pattern, row["text"] or "")
            if len(m.group(group)) >= least
        ]
        assert row["found"] == row["every"] == ",".join(s[2] for s in sorted(spans))


def test_character_models_tell_random_from_ordinary(spark):
    rnd = random.Random(4)
    syllables = ["con", "fig", "load", "er", "user", "name", "get", "set", "_", "item", "list"]
    ordinary = ["".join(rnd.choice(syllables) for _ in range(6)) for _ in range(900)]
    secrets = ["".join(rnd.choice(secret_scan.ALPHABET[:62]) for _ in range(28)) for _ in range(900)]
    samples = [(v, False) for v in ordinary[:600]] + [(v, True) for v in secrets[:600]]
    model = secret_scan.train(spark.createDataFrame(samples, "value string, secret boolean"))
    texts = [f"see {v[:20]}7{v[20:]} there" for v in ordinary[600:]] + [f"see {v} there" for v in secrets[600:]]
    rows = secret_scan.find_secrets(table(spark, texts), model).selectExpr("doc.doc_id", "size(all) AS n").collect()
    right = sum((row["n"] > 0) == (row["doc_id"] >= 300) for row in rows)
    assert right >= 0.97 * len(texts)
    assert secret_scan.train(spark.createDataFrame([], "value string, secret boolean")) == [0.0] * len(model)


def test_strict_personal_data_matches_plain_search(spark):
    parts = ["a.b", "@", "x-1.org", ".", "256", "10.0.0.1", "4111 1111 1111 1111", "4111111111111111", "+49 (30) 1234-567", "-", " ", "0", "é", "+", "_", "7"]
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub(r"\D", "", s)) <= 19 and luhn(re.sub(r"\D", "", s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
    ]
    docs = table(spark, [t for t in scrambled(parts, 400, 2) if t is None or not t.endswith("a@")])
    for row in personal_data.with_spans(docs).select("doc.text", listed("strict").alias("found")).collect():
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern, right in patterns
            for m in re.finditer(pattern, row["text"] or "")
            if right(m.group())
        ]
        assert row["found"] == ",".join(spans)


def test_redaction_keeps_everything_else(spark):
    texts = ["mail bo@x.org now, or +49 30 1234567.", None, "", "nothing here", "é 10.0.0.1é bo@x.org"]
    docs = table(spark, texts)
    clean = personal_data.redact(docs, personal_data.fit_selector(docs))
    assert clean.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert found == {0: "mail [email] now, or [phone].", 1: None, 2: "", 3: "nothing here", 4: "é [ip]é [email]"}


def contacts(count: int) -> list[str]:
    """Made-up texts with numbers and addresses, and with order numbers that are no personal data."""
    rnd = random.Random(7)

    def digits(size: int) -> str:
        return "".join(rnd.choice("123456789") for _ in range(size))

    return [
        f"call +{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)} or write to {rnd.choice('abc')}nna.{digits(3)}@example.org about order x{digits(8)} now"
        for _ in range(count)
    ]


def test_numbers_that_patterns_miss_are_redacted(spark):
    docs = table(spark, [*contacts(300), "call (017) 555-7713 about order x55577130 now"])
    clean = personal_data.redact(docs, personal_data.fit_selector(docs)).where("doc_id = 300").first()["text"]
    assert clean == "call [number] about order x55577130 now"


def test_copies_do_not_change_the_selector(spark):
    texts = contacts(200)
    once, often = table(spark, texts), table(spark, [*texts, *texts[:1] * 400])
    assert personal_data.fit_selector(once) == personal_data.fit_selector(often)


def test_whole_address_is_redacted(spark):
    docs = table(spark, [*contacts(300), "mail jürgen.müller@example.com, or (bo@example.org)."])
    clean = personal_data.redact(docs, personal_data.fit_selector(docs)).where("doc_id = 300").first()["text"]
    assert clean == "mail [address], or ([email])."


def test_boosted_trees_in_sql_score_as_in_python(spark):
    import numpy as np

    rnd = np.random.default_rng(5)
    rows = {"a": rnd.normal(size=600), "b": rnd.integers(0, 4, 600).astype(float)}
    positive = (rows["a"] > 0.3) ^ (rows["b"] > 1)
    model = fit({k: v[:400] for k, v in rows.items()}, positive[:400])
    scores = model.scores(rows, 600)
    assert ((scores > 0) == positive)[400:].mean() > 0.93
    table_ = spark.createDataFrame([(float(a), float(b)) for a, b in zip(rows["a"], rows["b"], strict=True)], "a double, b double")
    np.testing.assert_allclose([r[0] for r in table_.selectExpr(model.sql()).collect()], scores)


def test_license_templates():

    def scan(text: str) -> tuple:
        return licenses.scan(text.encode(), licenses.PHRASES, licenses.standard_templates())

    words, count, first, last, labels, matches, score = scan("Code: licensed under the Apache License, Version 2.0. All rights reserved")
    assert (words, count, first, last, labels) == (12, 1, 9, 9, ["reserved"])
    assert matches == [("apache-2.0", 1, 9)] and score == 8 / 12
    assert not scan("licensed under the old Apache License, Version 2.0")[5]
    assert scan("This work is licensed under the GNU General Public License, version 3.")[5][0][:2] == ("gpl", 0)
    assert scan("") == (0, 0, None, None, [], [], 0.0)
    assert scan("cc by cc-by CC_BY ccby")[1:4] == (3, 0, 4)


def test_license_lines_have_labels():
    lines = {
        "Released under the MIT License.": "mit",
        "This software is licensed under the MIT License": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
    }
    for line, label in lines.items():
        *_, matches, score = licenses.scan(line.encode(), licenses.PHRASES, licenses.standard_templates())
        assert label in {match[0] for match in matches} and score == 1.0, line
    assert licenses.scan(b"All rights reserved.", licenses.PHRASES, licenses.standard_templates())[4] == ["reserved"]
    assert not licenses.scan(b"not under the MIT License", licenses.PHRASES, licenses.standard_templates())[5]


#: Notices as they stand in source files, with comment signs and made-up names.
NOTICES = {
    "bsd-3-clause": """Copyright (c) 2020, Example Works
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *  * Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 *  * Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 *  * Neither the name of Example Works nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without
 *    specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS ``AS IS'' AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
 * SHALL EXAMPLE WORKS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
 * EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
 * OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
 * INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
 * STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
 * OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "mpl-2.0": """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation;
either version 2.1 of the License, or (at your option) any later version.""",
    "gpl": """Example is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of
the License, or (at your option) any later version.""",
    "cc0": "To the extent possible under law, Example Works has waived all copyright and related or neighboring rights to this text.",
    "cc-by-sa": "This page is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//     http://www.apache.org/licenses/LICENSE-2.0
// Unless required by applicable law or agreed to in writing, software
// distributed under the License is distributed on an "AS IS" BASIS,
// WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
// See the License for the specific language governing permissions and
// limitations under the License.""",
}


@pytest.mark.parametrize("label", NOTICES)
def test_notices_match_whole_and_only_with_all_words(label):
    def found(text: str) -> tuple[set, float]:
        *_, matches, score = licenses.scan(text.encode(), {}, licenses.standard_templates())
        return {match[0] for match in matches}, score

    labels, score = found(NOTICES[label])
    assert labels == {label} and score > 0.9
    changed = NOTICES[label].replace("under", "beyond").replace("source and binary", "source").replace("is subject to", "is beyond")
    assert changed != NOTICES[label]
    assert found(changed) == (set(), 0.0)


def test_versions_are_numbers():
    def labels(text: str) -> list:
        return [match[0] for match in licenses.scan(text.encode(), {}, licenses.standard_templates())[5]]

    assert labels("Licensed under CC BY 4.0, see below") == ["cc-by"]
    assert labels("Licensed under CC BY nothing at all") == labels("Licensed under CC BY-NC as agreed") == []


def test_template_automaton_takes_every_wording():
    template = licenses.compile_template("t", 'one <<beginOptional>>two <<var;name="v";match=".{1,2}">><<endOptional>> three four')
    accepted = {"one three four", "one two x three four", "one two x y three four"}
    for text in [*accepted, "one two three four x", "one x three four", "one two x y z three four", "one three"]:
        words = text.encode().split()
        assert (template.longest(words, 0) == len(words)) == (text in accepted), text


def test_license_columns_of_odd_rows(spark):
    rows = table(spark, [None, "", "x" * 100_000]).select(licenses.license_column().alias("f")).select("f.*").collect()
    assert [r["n_words"] for r in rows] == [0, 0, 1]


def test_phrases_stand_where_a_plain_search_finds_them():
    """Every word position is compared with every phrase, word by word."""
    rnd = random.Random(12)
    pool = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "é", "by-cc", "CC", "x1y", "\n", "0"]
    for _ in range(400):
        text = " ".join(rnd.choices(pool, k=rnd.randint(0, 40)))
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        at = [
            i
            for phrase in licenses.PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        found = licenses.scan(text.encode(), licenses.PHRASES, ())
        assert found[:4] == (len(words), len(at), min(at, default=None), max(at, default=None))
