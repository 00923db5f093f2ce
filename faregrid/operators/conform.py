"""From fleet trip records to the decoded, cleaned rows of the fact table.

``unify_fleets`` gives both fleets common column names and a fleet tag;
``conform_trips`` decodes the code columns, zero-fills measures and adds the
partition column.  Both are single projections, so Catalyst prunes unused
columns down to the Parquet scan and pushes date filters through them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.codes import PAYMENT_TYPES, RATE_CODES, VENDORS, decode_sql
from faregrid.functions.time import truncate_to_second_sql
from faregrid.sources.tables import FACT_SCHEMA

# The first pickup date the fact table takes in.
FACT_FLOOR = dt.date(2024, 1, 1)

# Fleet-specific column names and the common names they take.
FLEET_RENAMES: dict[str, dict[str, str]] = {
    "yellow": {
        "tpep_pickup_datetime": "pickup_datetime",
        "tpep_dropoff_datetime": "dropoff_datetime",
        "pu_location_id": "pickup_location_id",
        "do_location_id": "dropoff_location_id",
    },
    "green": {
        "lpep_pickup_datetime": "pickup_datetime",
        "lpep_dropoff_datetime": "dropoff_datetime",
        "pu_location_id": "pickup_location_id",
        "do_location_id": "dropoff_location_id",
    },
}

# Columns of the unified raw trip table and their types, in order.
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("taxi_type", "string"),
    ("vendor_id", "bigint"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("ratecode_id", "bigint"),
    ("pickup_location_id", "bigint"),
    ("dropoff_location_id", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("trip_type", "bigint"),
)

# Measures that are zero-filled (NULL and NaN become 0).
ZERO_FILLED = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def _fleet_projection(df: DataFrame, fleet: str, renames: Mapping[str, str]) -> list[str]:
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for name, dtype in RAW_COLUMNS:
        if name == "taxi_type":
            cols.append(f"'{fleet}' AS {name}")
        elif name in present:
            # Whole-number columns arrive as doubles in some fleets; try_cast keeps
            # NULL as NULL (and turns a NaN into NULL) instead of failing the job.
            cols.append(f"try_cast(`{present[name]}` AS {dtype}) AS {name}")
        else:
            cols.append(f"CAST(NULL AS {dtype}) AS {name}")
    return cols


def unify_fleets(
    frames: Mapping[str, DataFrame],
    renames: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """One raw trip table of all fleets under common column names.

    Every input record gives one output row (repeats stay repeated); a fleet
    that lacks a column gets NULL; fleet-only columns such as the
    store-and-forward flag are not carried.
    """
    renames = FLEET_RENAMES if renames is None else renames
    out = None
    for fleet, df in frames.items():
        part = df.selectExpr(*_fleet_projection(df, fleet, renames.get(fleet, {})))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("unify_fleets needs at least one fleet")
    return out


def _zero_filled(name: str, float32: bool) -> str:
    filled = f"coalesce(nanvl({name}, 0D), 0D)"
    return f"CAST(CAST({filled} AS float) AS double)" if float32 else filled


def conform_trips(raw: DataFrame, float32: bool = False) -> DataFrame:
    """Decoded, zero-filled fact rows with a ``pickup_date``; no row is dropped.

    - timestamps are cut to whole seconds;
    - the nine measures turn NULL and NaN into 0; ``airport_fee`` keeps NULL and
      turns NaN into NULL;
    - location ids and passenger count turn NULL into 0;
    - vendor, payment and rate codes become labels, ``Unknown`` for other codes;
    - ``trip_type`` becomes text ('1', '2') or NULL.

    ``float32=True`` rounds the nine measures to single precision (as a store
    with 32-bit floats would hold them) while keeping the double columns.
    The projection is one ``selectExpr``: every column is a built-in expression
    evaluated inside whole-stage codegen.
    """
    pickup = truncate_to_second_sql("pickup_datetime")
    cols = {
        "taxi_type": "taxi_type",
        "pickup_datetime": pickup,
        "dropoff_datetime": truncate_to_second_sql("dropoff_datetime"),
    }
    for name in ZERO_FILLED:
        cols[name] = _zero_filled(name, float32)
    cols["airport_fee"] = "CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END"
    cols["vendor_id"] = decode_sql("vendor_id", VENDORS)
    cols["pickup_location_id"] = "coalesce(pickup_location_id, 0)"
    cols["dropoff_location_id"] = "coalesce(dropoff_location_id, 0)"
    cols["passenger_count"] = "coalesce(try_cast(passenger_count AS smallint), CAST(0 AS smallint))"
    cols["payment_type"] = decode_sql("payment_type", PAYMENT_TYPES)
    cols["ratecode"] = decode_sql("ratecode_id", RATE_CODES)
    cols["trip_type"] = "CAST(trip_type AS string)"
    # Cutting the fraction of a second never changes the date.
    cols["pickup_date"] = "to_date(pickup_datetime)"
    return raw.selectExpr(
        *[f"CAST({cols[f.name]} AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT_SCHEMA.fields]
    )


def floor_timestamp(floor: dt.date) -> Column:
    """The first instant of ``floor`` as a ``timestamp_ntz`` literal.

    Built from text so the literal never passes through a time zone.
    """
    return ntz_literal(dt.datetime(floor.year, floor.month, floor.day))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding the wall-clock fields of ``value``."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(col: str, first: dt.date, last: dt.date | None = None) -> Column:
    """``first <= col < last + 1 day`` on a raw timestamp column.

    A half-open timestamp range on the stored column is what reaches the Parquet
    reader as a pushed filter; ``to_date(col) = day`` would not.
    """
    cond = F.col(col) >= floor_timestamp(first)
    if last is not None:
        cond = cond & (F.col(col) < floor_timestamp(last + dt.timedelta(days=1)))
    return cond


def fact_rows(raw: DataFrame, floor: dt.date = FACT_FLOOR, last: dt.date | None = None) -> DataFrame:
    """Conformed rows picked up on or after ``floor`` (and up to ``last``, if given).

    Cutting a pickup to whole seconds never changes its date, so the filter is
    applied to the raw timestamp, where it is pushed down to the scan.
    """
    return conform_trips(raw.where(day_range("pickup_datetime", floor, last)))
