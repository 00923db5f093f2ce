"""Helpers that hand whole texts to vectorised Python functions."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from faregrid.sources.tables import work_dir


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes; a null text counts as an empty one."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def per_text(function: Callable[[bytes], object], return_type: T.DataType) -> Callable[[Column], Column]:
    """Lift a function of one text (as bytes) to a column function.

    For a struct type the function returns one tuple per text, in field order.
    Only the text column travels to Python; the other columns stay in Spark.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_buffer().to_pybytes()) for text in texts], arrow_type)

    return F.arrow_udf(apply, return_type)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizers that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[0]..starts[0]+lengths[0]-1, then those of the next range, and so on."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
