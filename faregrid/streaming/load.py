"""Keep the fact table current as trip files land.

A day can be touched by several micro-batches, and late records can touch a
day loaded long ago, so no batch may simply overwrite the days it holds.
Each batch is therefore:

1. staged: its conformed rows are written to a staging table partitioned by
   (pickup_date, batch_id), replacing only that batch's partitions, so a
   retried batch is written once;
2. rebuilt: every day the batch touched is rewritten in the fact table from
   all staged rows of that day (read from that day's staging folders only),
   with a dynamic partition overwrite.

The stream's checkpoint records which files each batch read, so a restart
re-runs an unfinished batch with the same files and batch id, which both
steps make harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faregrid.operators.conform import FACT_FLOOR, fact_rows
from faregrid.sources.tables import FACT_SCHEMA, replace_partitions, write_days
from faregrid.streaming.landing import raw_stream

STAGED_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name != "pickup_date"]
    + [T.StructField("pickup_date", T.DateType(), True), T.StructField("batch_id", T.LongType(), True)]
)


def staged_days(spark: SparkSession, staging_path: str, schema: T.StructType, days: list[dt.date]) -> DataFrame:
    """All staged rows of some days, read from these days' folders only."""
    base = staging_path.rstrip("/")
    folders = [f"{base}/pickup_date={day.isoformat()}" for day in days]
    return spark.read.schema(schema).option("basePath", base).parquet(*folders)


def rebuild_touched_days(
    batch: DataFrame, batch_id: int, staging_path: str, fact_path: str, floor: dt.date = FACT_FLOOR
) -> list[dt.date]:
    """Stage one micro-batch of raw records and rebuild the fact days it touched.

    Only the pickup times are read to learn the touched days, and only those
    days' staging folders are read back, so a batch costs work in proportion to
    its own size and days, not to the stream's history.
    """
    staged = fact_rows(batch, floor).withColumn("batch_id", F.lit(batch_id).cast("long"))
    days = sorted(r[0] for r in staged.select("pickup_date").distinct().collect())
    replace_partitions(staged, staging_path, "pickup_date", "batch_id")
    if days:
        touched = staged_days(batch.sparkSession, staging_path, STAGED_SCHEMA, days)
        write_days(touched.drop("batch_id"), fact_path)
    return days


def stream_load(
    spark: SparkSession,
    landing_dir: str,
    fact_path: str,
    staging_path: str,
    checkpoint: str,
    floor: dt.date = FACT_FLOOR,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the load stream; with ``available_now`` it stops once every landed file is loaded."""
    stream = raw_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, bid: rebuild_touched_days(df, bid, staging_path, fact_path, floor)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
