"""Streams of trip records landing as Parquet files, one stream per fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators.conform import unify_fleets
from faregrid.sources.fleets import FLEET_SCHEMAS, FLEETS, check_columns

# Names of each fleet's landing files, or of folders of part files.
LANDING_GLOBS: dict[str, str] = {"yellow": "yellow_*.parquet", "green": "green_*.parquet"}


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    fleet: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Records of ``fleet``'s files in ``landing_dir``, read with the fleet's declared schema.

    Files that have landed by now are checked for their columns.
    """
    path = f"{landing_dir.rstrip('/')}/{glob or LANDING_GLOBS[fleet]}"
    check_columns(spark, path, fleet)
    reader = spark.readStream.schema(FLEET_SCHEMAS[fleet])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def raw_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both fleets' landing records under common column names (see ``unify_fleets``)."""
    return unify_fleets(
        {f: landing_stream(spark, landing_dir, f, max_files_per_trigger) for f in FLEETS}
    )
