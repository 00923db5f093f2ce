"""Loading: staging fleet files, the zone dimension and the date-partitioned fact table.

The fact table's watermark is not stored anywhere: it is the latest pickup
date the table holds.  Days are only ever loaded strictly after it (and on or
after the floor), which is what makes a daily run, a catch-up and a rerun
after a crash agree with each other.  Every day write is a dynamic partition
overwrite, so loading a day twice gives the same table as loading it once.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.operators.conform import (
    FACT_FLOOR,
    conform_trips,
    day_range,
    fact_rows,
    unify_fleets,
)
from faregrid.operators.dedupe import drop_repeats
from faregrid.plans.metrics import latest_loaded_date
from faregrid.sources.fleets import read_fleet
from faregrid.sources.jdbc import replace_rows
from faregrid.sources.tables import (
    add_days_in_order,
    append_table,
    read_fact,
    replace_table,
    write_days,
)
from faregrid.sources.zones import ZONE_COLUMNS

# Text the zone file uses for a missing value.
ZONE_MISSING_TEXT = "N/A"


class NoDayToLoad(RuntimeError):
    """Every source day after the watermark is already loaded."""


# --- staging ---------------------------------------------------------------


def ingest_fleet_files(
    spark: SparkSession,
    manifest: Sequence[tuple[str, str]],
    staging_root: str,
    table_fleets: Mapping[str, str],
) -> DataFrame:
    """Append each (file, staging table) pair of ``manifest`` to its staging table.

    Files of one table are read together, with that table's fleet schema
    (``table_fleets`` maps table -> fleet), and appended in one write per
    table: records are kept exactly as they are, repeats included.  Running
    the job again appends the same records again.  Returns the number of
    records appended per fleet, counted while they are written.
    """
    by_table: dict[str, list[str]] = {}
    for path, table in manifest:
        by_table.setdefault(table, []).append(path)
    appended: Counter[str] = Counter()
    for table, paths in by_table.items():
        fleet, written = table_fleets[table], Observation()
        records = read_fleet(spark, paths, fleet).observe(written, F.count(F.lit(1)).alias("rows_appended"))
        append_table(records, f"{staging_root.rstrip('/')}/{table}")
        appended[fleet] += written.get["rows_appended"]
    return spark.createDataFrame(list(appended.items()), "fleet string, rows_appended bigint")


def raw_from_staging(
    spark: SparkSession, staging_root: str, table_fleets: Mapping[str, str]
) -> DataFrame:
    """The unified raw trips (see ``unify_fleets``) of staging tables written by ``ingest_fleet_files``.

    ``table_fleets`` maps each staging table under ``staging_root`` to its fleet;
    each is read with that fleet's declared schema.
    """
    frames = {
        fleet: read_fleet(spark, f"{staging_root.rstrip('/')}/{table}", fleet)
        for table, fleet in table_fleets.items()
    }
    return unify_fleets(frames)


# --- zone dimension --------------------------------------------------------


def load_zones(raw_zones: DataFrame) -> DataFrame:
    """The zone dimension: columns by position, NULL or exactly 'N/A' text becomes ''.

    Every other text is kept exactly (case, blanks and accents unchanged).
    """
    df = raw_zones.select(*raw_zones.columns[:4]).toDF(*ZONE_COLUMNS)

    def clean(c: str):
        return F.when(
            F.col(c).isNull() | (F.col(c) == ZONE_MISSING_TEXT), F.lit("")
        ).otherwise(F.col(c)).alias(c)

    return df.select(
        F.col("location_id").cast("bigint").alias("location_id"),
        clean("borough"), clean("zone"), clean("service_zone"),
    )


def store_zones(zones: DataFrame, path: str) -> None:
    """Write the zone dimension, replacing what the path held."""
    replace_table(zones, path)


# --- fact table --------------------------------------------------------------


def _start_after(loaded: dt.date | None, floor: dt.date) -> dt.date:
    if loaded is None:
        return floor
    return max(floor, loaded + dt.timedelta(days=1))


def next_date_to_load(raw: DataFrame, fact: DataFrame, floor: dt.date = FACT_FLOOR) -> DataFrame:
    """One row holding the next source day to load, no row when none is left.

    The next day is the earliest raw pickup date on or after ``floor`` and
    strictly after the fact table's latest day; gaps are skipped and earlier
    days are never revisited.  The watermark is read once and applied as a
    literal range, which reaches the raw scan as a pushed filter.
    """
    start = _start_after(latest_loaded_date(fact), floor)
    return (
        raw.where(day_range("pickup_datetime", start))
        .agg(F.min(F.to_date("pickup_datetime")).alias("next_date"))
        .where(F.col("next_date").isNotNull())
    )


def next_day(raw: DataFrame, fact: DataFrame, floor: dt.date = FACT_FLOOR) -> dt.date | None:
    """The next source day to load, as a date (None when none is left)."""
    row = next_date_to_load(raw, fact, floor).first()
    return None if row is None else row[0]


def load_day(raw: DataFrame, fact_path: str, day: dt.date) -> None:
    """Replace ``day`` in the fact table with the conformed raw rows of that day.

    Only that day's rows are read (a pushed half-open range), other days are
    untouched, a day without source rows changes nothing, and a rerun gives the
    same table.  No floor applies.
    """
    write_days(conform_trips(raw.where(day_range("pickup_datetime", day, day))), fact_path)


def daily_load_run(
    spark: SparkSession, raw: DataFrame, fact_path: str, floor: dt.date = FACT_FLOOR
) -> dt.date:
    """The scheduled daily entry point: load exactly the next day after the watermark.

    Raises ``NoDayToLoad`` (leaving the table unchanged) when no day is left.
    A retried run after a failure derives the same watermark and loads the
    same day again, which the partition overwrite makes harmless.
    """
    day = next_day(raw, read_fact(spark, fact_path), floor)
    if day is None:
        raise NoDayToLoad("every source day after the watermark is already loaded")
    load_day(raw, fact_path, day)
    return day


def catch_up(spark: SparkSession, raw: DataFrame, fact_path: str, floor: dt.date = FACT_FLOOR) -> None:
    """Load every source day after the watermark, as repeated daily runs would.

    Days on or before the watermark are never reloaded, even if the source
    holds more rows for them.  The pending days are written in one job and
    appear in the table in ascending order, so after a stop the watermark is
    the last whole day and a rerun continues behind it.
    """
    start = _start_after(latest_loaded_date(read_fact(spark, fact_path)), floor)
    add_days_in_order(conform_trips(raw.where(day_range("pickup_datetime", start))), fact_path)


def source_fact_reconciliation(
    raw: DataFrame, fact: DataFrame, floor: dt.date = FACT_FLOOR
) -> DataFrame:
    """Raw records against fact rows per pickup date and fleet, up to the latest fact day.

    Both sides are reduced to one row per day and fleet before they meet, so
    the full outer join is over a calendar's worth of rows.
    """
    spark = fact.sparkSession
    last = latest_loaded_date(fact)
    schema = T.StructType(
        [
            T.StructField("pickup_date", T.DateType(), True),
            T.StructField("taxi_type", T.StringType(), True),
            T.StructField("source_rows", T.LongType(), True),
            T.StructField("fact_rows", T.LongType(), True),
            T.StructField("missing_rows", T.LongType(), True),
        ]
    )
    if last is None or last < floor:
        return spark.createDataFrame([], schema)
    src = (
        raw.where(day_range("pickup_datetime", floor, last))
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type")
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    fct = (
        fact.where(F.col("pickup_date").between(F.lit(floor), F.lit(last)))
        .groupBy("pickup_date", "taxi_type")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    joined = src.join(fct, ["pickup_date", "taxi_type"], "full_outer")
    return joined.select(
        "pickup_date",
        "taxi_type",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        (F.coalesce("source_rows", F.lit(0)) - F.coalesce("fact_rows", F.lit(0))).cast("bigint").alias("missing_rows"),
    )


def repair_partial_days(
    spark: SparkSession, raw: DataFrame, fact_path: str, floor: dt.date = FACT_FLOOR
) -> list[dt.date]:
    """Reload every loaded day whose fact rows no longer match the source.

    Days that match are not rewritten; a rerun finds nothing to repair.  The
    mismatched days (at most one per calendar day) are read back to the driver
    and all reloaded in one partition overwrite.  Returns the repaired days.
    """
    recon = source_fact_reconciliation(raw, read_fact(spark, fact_path), floor)
    days = [
        r[0]
        for r in recon.where(F.col("missing_rows") != 0).select("pickup_date").distinct().orderBy("pickup_date").collect()
    ]
    if not days:
        return []
    rows = raw.where(day_range("pickup_datetime", days[0], days[-1])).where(
        F.to_date("pickup_datetime").isin(days)
    )
    write_days(conform_trips(rows), fact_path)
    return days


def load_fact(raw: DataFrame, fact_path: str, floor: dt.date = FACT_FLOOR) -> None:
    """Write every conformed day on or after ``floor`` (a full initial load)."""
    write_days(fact_rows(raw, floor), fact_path)


# --- copies of the raw table ---------------------------------------------------


def copy_sample(raw: DataFrame, target_path: str, n: int = 100_000) -> None:
    """Replace the table at ``target_path`` with up to ``n`` raw rows.

    Which rows is left open; no row is repeated more often than in the source.
    A limit is the feature here, and ``n`` bounds what the final task gathers.
    """
    replace_table(raw.limit(n), target_path)


def copy_sample_jdbc(raw: DataFrame, url: str, table: str, properties: dict, n: int = 100_000) -> None:
    """Replace a database table with up to ``n`` raw rows, in batches of 10,000."""
    replace_rows(raw.limit(n), url, table, properties)


def dedupe_staging(raw: DataFrame, target_path: str) -> None:
    """Write the raw rows with exact repeats removed, replacing the target's content."""
    replace_table(drop_repeats(raw), target_path)
