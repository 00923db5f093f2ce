"""Stage each fleet's trip files as they land, every record exactly once.

Each fleet is its own stream into its own staging folder through Spark's file
sink, whose commit log and the source's checkpoint together make every landed
file staged exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregrid.sources.fleets import FLEETS
from faregrid.streaming.landing import landing_stream


def stream_ingest_fleet_files(
    spark: SparkSession,
    landing_dir: str,
    staging_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> dict[str, StreamingQuery]:
    """Start one staging stream per fleet; records are appended unchanged."""
    queries = {}
    for fleet in FLEETS:
        writer = (
            landing_stream(spark, landing_dir, fleet, max_files_per_trigger)
            .writeStream.format("parquet")
            .option("path", f"{staging_root.rstrip('/')}/{fleet}")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{fleet}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries[fleet] = writer.start()
    return queries
