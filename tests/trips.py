"""Hand-built raw trips for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from faregrid.operators.conform import RAW_COLUMNS

RAW_DDL = ", ".join(f"{n} {t}" for n, t in RAW_COLUMNS)

BASE = dict(
    taxi_type="yellow", vendor_id=1, passenger_count=1, trip_distance=2.0, ratecode_id=1,
    pickup_location_id=1, dropoff_location_id=2, payment_type=1, fare_amount=10.0, extra=0.0,
    mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=12.5,
    congestion_surcharge=0.0, airport_fee=0.0, trip_type=None,
)


def trip(pickup: dt.datetime, seconds: float = 600, **kw) -> dict:
    row = dict(BASE)
    row.update(kw)
    row["pickup_datetime"] = pickup
    row["dropoff_datetime"] = pickup + dt.timedelta(seconds=seconds)
    return row


def raw_df(spark, rows: list[dict]):
    names = [n for n, _ in RAW_COLUMNS]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_DDL)


ZONES_DDL = "location_id bigint, borough string, zone string, service_zone string"


def zones_df(spark, rows=None):
    rows = rows or [
        (1, "Northbank", "Alpha", "Core Zone"),
        (2, "Southport", "Beta", "Outer Zone"),
        (3, "Southport", "Beta", "Outer Zone"),
        (4, "N/A", "Gamma", "N/A"),
        (5, "Eastmere", "N/A", None),
    ]
    return spark.createDataFrame(rows, ZONES_DDL)
