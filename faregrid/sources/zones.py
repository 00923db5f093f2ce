"""The taxi-zone lookup file: zone id, borough, zone name and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")

# The lookup file's header names its columns differently; they are taken by position.
ZONE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV (with header, quoted fields) by position.

    No text is treated as NULL on read; turning the file's missing markers into
    empty strings is the job of ``load_zones``.
    """
    raw = spark.read.schema(ZONE_CSV_SCHEMA).option("header", True).option("quote", '"').csv(path)
    return raw.toDF(*ZONE_COLUMNS)


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup stored as Parquet, its four columns taken by position."""
    raw = spark.read.parquet(path)
    return raw.select(*raw.columns[:4]).toDF(*ZONE_COLUMNS)
