"""Fleet migration: do riders of one fleet show up in the other fleet later?

With no rider key, a rider is approximated by a trip signature (see
``faregrid.operators.signatures``).  Signatures are counted, not trips, so
repeated trips change nothing.  The method has false positives (different
riders sharing a pattern) and false negatives (a rider changing route,
payment or hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.signatures import (
    SIGNATURE,
    approx_distinct_signatures,
    count_flags,
    migration_conditions,
    pairs,
    signature_rows,
    slice_flags,
)

COVERED_MONTHS = (202401, 202404, 202407)


def trip_signatures(fact: DataFrame) -> DataFrame:
    """Distinct (fleet, month, signature) rows: the sets the migration reports compare."""
    return signature_rows(fact).distinct()


def fleet_migration(
    fact: DataFrame, src: str = "yellow", dst: str = "green", early: int = 202401, late: int = 202407
) -> DataFrame:
    """One row: |E|, |E and G|, |E and Y|, |(E and G) minus Y|.

    E = ``src`` signatures of ``early``, G = ``dst`` signatures of ``late``,
    Y = ``src`` signatures of ``late``.  With no trips, four zeros.
    """
    flags = slice_flags(fact, {"e": (src, early), "g": (dst, late), "y": (src, late)})
    c = migration_conditions("e", "g", "y")
    return count_flags(
        flags,
        {
            "yellow_signatures_january": c["src"],
            "also_seen_in_green_july": c["in_dst"],
            "also_seen_in_yellow_july": c["in_src"],
            "likely_migrated_to_green": c["migrated"],
        },
    )


def migrated_signatures(
    fact: DataFrame, src: str = "yellow", dst: str = "green", early: int = 202401, late: int = 202407
) -> DataFrame:
    """The signatures in E and G but not in Y, one row each."""
    flags = slice_flags(fact, {"e": (src, early), "g": (dst, late), "y": (src, late)})
    return (
        flags.where(migration_conditions("e", "g", "y")["migrated"])
        .select(*SIGNATURE)
    )


def fleet_migration_matrix(
    fact: DataFrame, src: str = "yellow", dst: str = "green", months=COVERED_MONTHS
) -> DataFrame:
    """Migration counts for every (earlier, later) pair of ``months``, in one scan and one shuffle."""
    slices = {}
    for m in months:
        slices[f"s{m}"] = (src, m)
        slices[f"d{m}"] = (dst, m)
    flags = slice_flags(fact, slices)
    outputs = {}
    for early, late in pairs(months):
        c = migration_conditions(f"s{early}", f"d{late}", f"s{late}")
        for name, cond in c.items():
            outputs[f"{name}_{early}_{late}"] = cond
    wide = count_flags(flags, outputs)
    rows = [
        F.struct(
            F.lit(early).alias("early_month"),
            F.lit(late).alias("late_month"),
            F.col(f"src_{early}_{late}").alias("src_signatures"),
            F.col(f"in_dst_{early}_{late}").alias("seen_in_dst"),
            F.col(f"in_src_{early}_{late}").alias("seen_in_src"),
            F.col(f"migrated_{early}_{late}").alias("likely_migrated"),
        )
        for early, late in pairs(months)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_signature_counts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and approximate distinct signatures per fleet and month (HyperLogLog++)."""
    return approx_distinct_signatures(signature_rows(fact), rsd)


__all__ = [
    "approx_signature_counts",
    "fleet_migration",
    "fleet_migration_matrix",
    "migrated_signatures",
    "trip_signatures",
]
