"""Trip record files of the two fleets.

Each fleet ships its own column names and column set, so each is read with its
own declared schema: types are never inferred, and files whose columns differ
from the schema stop the load instead of reading as NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLEETS = ("yellow", "green")

_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Column layout of a yellow-fleet trip file, in file order.
YELLOW_SCHEMA = _schema(
    ("vendor_id", _L),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("ratecode_id", _D),
    ("store_and_fwd_flag", _S),
    ("pu_location_id", _L),
    ("do_location_id", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
)

# Column layout of a green-fleet trip file, in file order.
GREEN_SCHEMA = _schema(
    ("vendor_id", _L),
    ("lpep_pickup_datetime", _TS),
    ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S),
    ("ratecode_id", _D),
    ("pu_location_id", _L),
    ("do_location_id", _L),
    ("passenger_count", _D),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("ehail_fee", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("payment_type", _L),
    ("trip_type", _D),
    ("congestion_surcharge", _D),
)

FLEET_SCHEMAS: dict[str, T.StructType] = {"yellow": YELLOW_SCHEMA, "green": GREEN_SCHEMA}

# Name of each fleet's trip table inside a source folder.
FLEET_TABLES: dict[str, str] = {"yellow": "yellow_trips", "green": "green_trips"}


def table_path(source_dir: str, table: str) -> str:
    """Path of ``table`` (a Parquet file or folder) inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_columns(spark: SparkSession, path: str | list[str], fleet: str) -> None:
    """Stop if the files at ``path`` have other columns than the fleet's schema.

    Executors merge the files' schemas, so a renamed or added column in any
    file is found.  A column that only some files lack is not: others have it.
    A path without files passes.
    """
    try:
        found = set(spark.read.option("mergeSchema", True).parquet(*([path] if isinstance(path, str) else path)).columns)
    except AnalysisException as err:
        if (err.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return
        raise
    declared = set(FLEET_SCHEMAS[fleet].fieldNames())
    if found != declared:
        raise ValueError(
            f"{fleet} trip files at {path}: missing columns {sorted(declared - found)}, unknown columns {sorted(found - declared)}"
        )


def read_fleet(spark: SparkSession, paths: str | list[str], fleet: str) -> DataFrame:
    """Read one fleet's trip files with that fleet's declared schema."""
    if isinstance(paths, str):
        paths = [paths]
    check_columns(spark, paths, fleet)
    return spark.read.schema(FLEET_SCHEMAS[fleet]).parquet(*paths)


def read_fleets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both fleets' trip tables of a source folder, keyed by fleet."""
    return {
        fleet: read_fleet(spark, table_path(source_dir, FLEET_TABLES[fleet]), fleet)
        for fleet in FLEETS
    }
