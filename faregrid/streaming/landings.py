"""Loads from the landing log that resume over separate runs, with a log of the runs.

Each run is a stream of its own that takes in what has landed since the last
one and then stops.  What outlives a run is a folder with

* ``progress``: the stream's checkpoint, so no record is taken in twice,
* ``staged``: all landed records, by pickup date and batch,
* ``fact``: one row per landed record, by pickup date,
* ``runs``: one row per run.

A run that stops half-way is repeated with the same records and batch number,
and replaces what it wrote before.  What it logs follows from the staged
records alone, so the repeated run logs the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faregrid.operators.conform import FACT_FLOOR
from faregrid.sources.tables import read_table, replace_partitions
from faregrid.streaming.load import staged_days

#: The log of landed trip records.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("file_month", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
BY_DAY = T.StructType([*LANDED_SCHEMA.fields, T.StructField("pickup_date", T.DateType())])
STAGED = T.StructType([*BY_DAY.fields, T.StructField("batch_id", T.LongType())])
RUNS = T.StructType(
    [
        T.StructField("landed_at", T.TimestampNTZType()),
        *(
            T.StructField(name, T.LongType())
            for name in ("new_records", "touched_days", "reopened_days", "rebuilt_rows", "fact_rows", "batch_id")
        ),
    ]
)


def load_landed(batch: DataFrame, batch_id: int, tables: str, floor: dt.date = FACT_FLOOR) -> None:
    """Stage the records of a run, rebuild the days they touch, and log the run."""
    spark = batch.sparkSession
    rows = batch.withColumn("pickup_date", F.to_date("pickup_datetime")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    arrived = rows.groupBy("pickup_date").agg(F.count("*"), F.max("landed_at")).collect()  # one row per day
    if not arrived:
        return
    days = sorted(day for day, *_ in arrived if day is not None and day >= floor)
    reopened = rebuilt = 0
    if days:
        replace_partitions(rows.where(F.col("pickup_date") >= F.lit(floor)), f"{tables}/staged", "pickup_date", "batch_id")
        touched = staged_days(spark, f"{tables}/staged", STAGED, days)
        replace_partitions(touched.drop("batch_id"), f"{tables}/fact", "pickup_date")
        per_day = touched.groupBy("pickup_date").agg(F.count("*").alias("rows"), F.min("batch_id").alias("first"))
        rebuilt, reopened = per_day.agg(F.sum("rows"), F.count_if(F.col("first") < batch_id)).first()
    run = (
        max(landed for *_, landed in arrived),
        sum(count for _, count, _ in arrived),
        len(days),
        reopened,
        rebuilt,
        read_table(spark, f"{tables}/fact", BY_DAY).count(),
        batch_id,
    )
    replace_partitions(spark.createDataFrame([run], RUNS), f"{tables}/runs", "batch_id")


def resume_load(spark: SparkSession, landing_dir: str, tables: str, floor: dt.date = FACT_FLOOR) -> StreamingQuery:
    """Start a run over the landing-log files that no earlier run has read; it stops once they are loaded."""
    stream = spark.readStream.schema(LANDED_SCHEMA).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: load_landed(batch, batch_id, tables, floor))
    return writer.option("checkpointLocation", f"{tables}/progress").trigger(availableNow=True).start()


def logged_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The log of runs, in order."""
    return read_table(spark, f"{tables}/runs", RUNS).orderBy("batch_id").drop("batch_id")
