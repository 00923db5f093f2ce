import hashlib
import random

from faregrid.llm.repeats import remove_repeats


def plain(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    """The definition, string by string."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                gone[start : start + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        result[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def found(spark, texts: dict[int, str | None]) -> dict[int, tuple]:
    rows = [(f"lang{i}", text, i, -1) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "lang string, text string, doc_id long, kept int")
    return {
        r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
        for r in remove_repeats(docs).collect()
    }


def test_removes_what_the_definition_removes(spark):
    rnd = random.Random(5)

    def word() -> str:
        return "".join(rnd.choice("abcdé ") for _ in range(rnd.randint(2, 9)))

    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts: dict[int, str | None] = {}
    for i in range(0, 240, 3):
        parts = [" ".join(word() for _ in range(rnd.randint(0, 40)))]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(passages)
            cut = rnd.randint(0, 80)
            parts += [passage[cut : cut + rnd.randint(60, 400)], " ".join(word() for _ in range(rnd.randint(0, 30)))]
        texts[i] = "".join(parts)
    texts |= {300: texts[3], 301: texts[3], 302: "a" * 700, 303: "ab" * 300, 304: "ab" * 49, 305: "", 306: None, 307: "a" * 100}
    texts |= {308: passages[0][:99], 309: passages[0][:100], 310: "x" + passages[0] * 3}
    assert found(spark, texts) == plain(texts, 100)


def test_repeated_rows_are_one_document(spark):
    rnd = random.Random(8)
    a, b, c = ("".join(rnd.choice("abcdefgh ") for _ in range(400)) for _ in range(3))
    first, second = sorted([a + b, b + c])
    rows = [(4, a + b), (4, b + c), (4, a + b), (9, c + a), (9, c + a), (2, c[:150]), (11, a)]
    want = plain({0: c[:150], 1: first, 2: second, 3: c + a, 4: a}, 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r["doc_id"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted((i, want[n][1], want[n][3]) for n, i in enumerate([2, 4, 4, 9, 11]))


def test_empty_table(spark):
    assert found(spark, {}) == {}
