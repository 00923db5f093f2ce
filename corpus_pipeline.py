"""A corpus from raw documents to piece ids: clean, deduplicate, redact, mix, encode.

Each stage is a function of (spark, docs, source_dir) over a table with the
columns of documents.  ``run`` applies them in order; what a stage keeps is
written to the cluster's shared work folder and read back by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import mixing, personal_data, pieces, quality_rules, simhash
from faregrid.llm.texts import documents, stored, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules learned from the labels table."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    clean = personal_data.redact(docs, personal_data.fit_selector(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order."""
    return mixing.mix(docs).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.with_piece_ids(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``source_dir``."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), "corpus")
    return STAGES[-1][1](spark, docs, source_dir)
