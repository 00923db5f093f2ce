"""Quality rules, near-duplicates, redaction, mixing and piece ids, one after another."""

import os
import random

from pyspark.sql import functions as F

from faregrid.llm import mixing, personal_data, pieces, quality_rules, simhash
from faregrid.llm.texts import stored

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_each_operator_takes_what_the_one_before_kept(spark):
    rnd = random.Random(13)
    words = ["".join(rnd.choices("abcdefghiklmnoprstu", k=rnd.randint(2, 9))) for _ in range(900)]
    texts = {i: " ".join(rnd.sample(words, 60)) for i in range(120)}
    texts[200] = texts[3]  # a copy
    texts[201] = "spam " * 60  # fails the rules
    texts[202] = " ".join(rnd.sample(words, 60)) + " write to jane.doe@example.com today"  # an invented address
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i != 201), 0) for i in texts], "doc_id long, quality int, toxic int")
    good = stored(quality_rules.keep_good(docs, labels), "good")
    single = stored(simhash.keep_one_each(good), "single")
    assert {r["doc_id"] for r in single.collect()} == set(texts) - {200, 201}
    clean = stored(personal_data.redact(single, personal_data.fit_selector(single)), "clean")
    assert clean.where("doc_id = 202 AND text LIKE '%write to [email] today'").count() == 1
    mixed = stored(mixing.mix(clean).select("doc.*"), "mixed")
    assert mixed.columns == docs.columns
    coded = pieces.with_piece_ids(mixed, PIECES)
    back = coded.where(pieces.decode_column("piece_ids", PIECES) == F.col("text"))
    assert coded.count() == back.count() == mixed.count() > 60
