"""Storage of the fact table, logs and other tables the jobs write.

The fact table is Parquet partitioned by ``pickup_date``.  Loads replace whole
days with dynamic partition overwrite: only the days present in the written
data are replaced, every other day is left as it is, and rerunning a load
gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_PARTITION = "pickup_date"

# Columns of the fact table, in order; pickup_date is the partition column.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("taxi_type", T.StringType(), True),
        T.StructField("pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("dropoff_datetime", T.TimestampNTZType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("extra", T.DoubleType(), True),
        T.StructField("mta_tax", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("improvement_surcharge", T.DoubleType(), True),
        T.StructField("congestion_surcharge", T.DoubleType(), True),
        T.StructField("airport_fee", T.DoubleType(), True),
        T.StructField("vendor_id", T.StringType(), True),
        T.StructField("pickup_location_id", T.LongType(), True),
        T.StructField("dropoff_location_id", T.LongType(), True),
        T.StructField("passenger_count", T.ShortType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("ratecode", T.StringType(), True),
        T.StructField("trip_type", T.StringType(), True),
        T.StructField(FACT_PARTITION, T.DateType(), True),
    ]
)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir`` so that every
    executor sees it; nothing is written to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
    return f"{base.rstrip('/')}/faregrid/{name}-{uuid.uuid4().hex}"


def _missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; a table never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table (empty if nothing was loaded yet)."""
    return read_table(spark, path, FACT_SCHEMA)


def day_versions(spark: SparkSession, path: str) -> DataFrame:
    """``pickup_date`` and ``version`` of every day in the table of days at ``path``.

    The version follows from the names, sizes and times of the day's files, so
    each rewrite of a day changes it.  No file is opened.
    """
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    except AnalysisException as err:
        if _missing_path(err):
            return spark.createDataFrame([], f"{FACT_PARTITION} date, version long")
        raise
    day = F.regexp_extract("path", f"{FACT_PARTITION}=([0-9-]+)", 1).cast("date")
    return files.groupBy(day.alias(FACT_PARTITION)).agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("version")
    )


def replace_partitions(df: DataFrame, path: str, *columns: str, max_records_per_file: int = 5_000_000) -> None:
    """Replace, in the table partitioned by ``columns`` at ``path``, every partition present in ``df``.

    Each scan task may hold rows of many partitions.  The rows are therefore
    rebalanced first: a small partition becomes one file, and Spark splits a
    large one over several tasks.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*columns)
        .parquet(path)
    )


def write_days(fact_rows: DataFrame, path: str) -> None:
    """Replace, in the table of days at ``path``, every day present in ``fact_rows``."""
    replace_partitions(fact_rows.select(*FACT_SCHEMA.fieldNames()), path, FACT_PARTITION)


def add_days_in_order(fact_rows: DataFrame, path: str) -> None:
    """Add new days to the table of days at ``path``, the earliest first.

    All rows are written once to a folder beside the table, then its day
    folders are moved into place in ascending order.  Wherever a stop falls,
    the table holds every new day up to its latest one, whole.  A stopped run
    leaves its own folder beside the table; nothing reads it.
    """
    staged = stage_days(fact_rows, path)
    move_days(fact_rows.sparkSession, staged, lambda day: path)


def stage_days(fact_rows: DataFrame, path: str) -> str:
    """Write all days of ``fact_rows`` to a new folder beside the table at ``path``, out of its readers' sight."""
    staged = f"{path.rstrip('/')}.pending-{uuid.uuid4().hex}"
    write_days(fact_rows, staged)
    return staged


def move_days(spark: SparkSession, staged: str, table_of: Callable[[str], str]) -> None:
    """Move staged days, the earliest first, each into the table that ``table_of`` names for its date ('2024-01-31')."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    store = folder(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(entry.getPath().getName() for entry in store.listStatus(folder(staged)) if entry.isDirectory())
    for name in names:
        table = table_of(name.partition("=")[2])
        store.mkdirs(folder(table))
        move_day(store, folder(staged, name), folder(table, name))
    store.delete(folder(staged), True)


def move_day(store, source, target) -> None:
    """Move one day's folder into the table."""
    if not store.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` to the Parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole content of the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
