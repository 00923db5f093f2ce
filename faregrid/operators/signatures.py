"""Trip signatures: the stand-in for a rider, who has no key in the data.

A signature is (pickup zone id, dropoff zone id, payment label, pickup hour).
Cash and unknown payments are left out because they match by chance too often.
Set algebra between fleet-and-month slices of signatures (intersection,
difference) is done with one grouping per signature and boolean flags per
slice, so every slice is read in the same scan and nothing is joined twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.time import trip_month

SIGNATURE = ("pickup_location_id", "dropoff_location_id", "payment_type", "pickup_hour")

# Payment labels whose trips carry no usable signature.
EXCLUDED_PAYMENTS = ("Unknown", "Cash")


def signature_rows(fact: DataFrame) -> DataFrame:
    """Fleet, month and signature of every trip with a usable payment label."""
    return fact.where(~F.col("payment_type").isin(*EXCLUDED_PAYMENTS)).select(
        "taxi_type",
        trip_month("pickup_datetime").alias("trip_month"),
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type",
        F.hour("pickup_datetime").alias("pickup_hour"),
    )


def month_range(month: int) -> Column:
    """``pickup_date`` inside the month ``month`` (YYYYMM).

    On the stored fact table this prunes the scan to the month's partitions.
    """
    year, mon = divmod(month, 100)
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), 1 if mon == 12 else mon + 1, 1)
    d = F.col("pickup_date")
    return (d >= F.lit(first)) & (d < F.lit(nxt))


def slice_flags(fact: DataFrame, slices: Mapping[str, tuple[str, int]]) -> DataFrame:
    """One row per signature seen in any slice, with one boolean column per slice.

    ``slices`` maps a flag name to (fleet, YYYYMM).  Only the slices' months
    are read (the month ranges reach the scan), and the grouping on the
    signature is the only shuffle; map-side partial aggregation collapses
    repeated trips before it.
    """
    months = sorted({m for _, m in slices.values()})
    in_months = reduce(lambda a, b: a | b, [month_range(m) for m in months])
    rows = signature_rows(fact.where(in_months))
    flags = [
        F.max((F.col("taxi_type") == fleet) & (F.col("trip_month") == month)).alias(name)
        for name, (fleet, month) in slices.items()
    ]
    return rows.groupBy(*SIGNATURE).agg(*flags)


def count_flags(flags: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """One row of signature counts, one count per boolean condition in ``outputs``."""
    return flags.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in outputs.items()]
    )


def migration_conditions(early: str, dst: str, src_late: str) -> dict[str, Column]:
    """Counts of E, E and G, E and Y, (E and G) minus Y for flags E, G, Y."""
    e, g, y = F.col(early), F.col(dst), F.col(src_late)
    return {"src": e, "in_dst": e & g, "in_src": e & y, "migrated": e & g & ~y}


def pairs(months: Sequence[int]) -> list[tuple[int, int]]:
    """Every (earlier, later) pair of ``months``."""
    ms = sorted(months)
    return [(a, b) for i, a in enumerate(ms) for b in ms[i + 1:]]


def approx_distinct_signatures(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per fleet and month: trips and an approximate count of distinct signatures.

    HyperLogLog++ sketches have a fixed size, so a month holding a third of all
    trips costs no more state than a small one.
    """
    return (
        rows.groupBy("taxi_type", "trip_month")
        .agg(
            F.count(F.lit(1)).alias("trips_count"),
            F.approx_count_distinct(F.struct(*SIGNATURE), rsd).alias("approx_signatures"),
        )
    )
