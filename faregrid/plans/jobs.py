"""Runnable jobs over a source folder of Parquet tables.

A source folder holds ``yellow_trips``, ``green_trips`` (each fleet's trip
records) and ``zone_lookup`` (the zone file).  Each job here takes
``(spark, source_dir)``, derives what it needs from those tables with Spark
and returns a DataFrame.  Jobs that write (loads, logs, staging) write under
a fresh folder of the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.conform import conform_trips, fact_rows, unify_fleets
from faregrid.operators.dedupe import duplicate_profile
from faregrid.plans import backfill, loading, metrics, migration, quality, reports
from faregrid.plans.quality import LOG_SCHEMA
from faregrid.sources.fleets import FLEET_TABLES, read_fleets, table_path
from faregrid.sources.tables import read_fact, read_table, work_dir
from faregrid.sources.zones import read_zone_table


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both fleets' records under common names (see ``unify_fleets``)."""
    return unify_fleets(read_fleets(spark, source_dir))


def zone_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned zone dimension (see ``load_zones``)."""
    return loading.load_zones(read_zone_table(spark, table_path(source_dir, "zone_lookup")))


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows derived from the raw tables: conformed, picked up on or after the floor."""
    return fact_rows(raw_trips(spark, source_dir))


# --- ingestion and conforming ---------------------------------------------


def unify(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_trips(spark, source_dir)


def conform(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_trips(raw_trips(spark, source_dir))


def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the zone file and store it as the dimension, replacing earlier content."""
    target = work_dir(spark, "dim_location")
    loading.store_zones(zone_dimension(spark, source_dir), target)
    return spark.read.parquet(target)


def ingest_fleet_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each fleet's trip files to its own staging table; rows appended per fleet."""
    staging = work_dir(spark, "staging")
    manifest = [(table_path(source_dir, FLEET_TABLES[f]), f"{f}_tripdata") for f in ("yellow", "green")]
    counts = loading.ingest_fleet_files(
        spark, manifest, staging, {"yellow_tripdata": "yellow", "green_tripdata": "green"}
    )
    return counts


def copy_sample(spark: SparkSession, source_dir: str, n: int = 100_000) -> DataFrame:
    """Replace a sample table with up to n raw trips and read it back."""
    target = work_dir(spark, "trips_raw_copy")
    loading.copy_sample(raw_trips(spark, source_dir), target, n)
    return spark.read.parquet(target)


def dedupe_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw trips without exact repeats and read the table back."""
    target = work_dir(spark, "trips_raw_dedup")
    loading.dedupe_staging(raw_trips(spark, source_dir), target)
    return spark.read.parquet(target)


def duplicate_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated records per fleet, comparing each fleet's records in all columns."""
    frames = read_fleets(spark, source_dir)
    out = None
    for fleet, df in frames.items():
        part = duplicate_profile(df.withColumn("taxi_type", F.lit(fleet)), ["taxi_type"])
        out = part if out is None else out.unionByName(part)
    return out


def catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every day after the (empty) fact table's watermark and read the table back."""
    target = work_dir(spark, "fact_trips")
    loading.catch_up(spark, raw_trips(spark, source_dir), target)
    return read_fact(spark, target)


def schedule_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, check and measure every source day on a fresh set of tables; the quality log with the loaded days."""
    root = work_dir(spark, "backfill")
    backfill.run_pending_days(spark, raw_trips(spark, source_dir), f"{root}/fact", f"{root}/log", f"{root}/metrics")
    return read_table(spark, f"{root}/log", backfill.DAY_LOG_SCHEMA).select("loaded_date", *LOG_SCHEMA.fieldNames())


# --- reports -------------------------------------------------------------


def _fz(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return fact(spark, source_dir), zone_dimension(spark, source_dir)


def revenue_by_day_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup day, fleet and pickup zone name; no filter."""
    return reports.revenue_by_day_zone(*_fz(spark, source_dir))


def revenue_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per week (starting Sunday) and fleet; no filter."""
    return reports.revenue_by_week(fact(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per calendar month and fleet; stray months keep their own rows."""
    return reports.revenue_by_month(fact(spark, source_dir))


def top_hour_zone_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k pickup hour and zone pairs with the highest median revenue per hour (timed trips)."""
    return reports.top_hour_zone_rate(*_fz(spark, source_dir))


def top_zone_fare_per_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k fleet and pickup zone pairs with the highest median fare per mile (>= 0.1 mi)."""
    return reports.top_zone_fare_per_mile(*_fz(spark, source_dir))


def tip_ratio_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median tip share of fare per payment label for fares >= min_fare, with totals."""
    return reports.tip_ratio_by_payment(fact(spark, source_dir))


def top_zones_by_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k pickup zones with more than ``min_trips`` timed trips and the highest median rate."""
    return reports.top_zones_by_rate(*_fz(spark, source_dir))


def rate_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median revenue per hour per weekday (Monday = 1) and pickup hour, timed trips."""
    return reports.rate_heatmap(fact(spark, source_dir))


def rate_by_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median revenue per hour per fleet, over every timed trip of the fleet."""
    return reports.rate_by_fleet(fact(spark, source_dir))


def fare_per_mile_by_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median fare per mile per fleet for trips of at least 0.1 miles."""
    return reports.fare_per_mile_by_fleet(fact(spark, source_dir))


def rate_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median revenue per hour per fleet on weekdays against weekends (Saturday, Sunday)."""
    return reports.rate_by_day_type(fact(spark, source_dir))


def rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median revenue per hour per pickup hour of the day, timed trips."""
    return reports.rate_by_hour(fact(spark, source_dir))


def price_demand_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups and median fare per mile per pickup hour (>= 0.1 mi); no elasticity fit."""
    return reports.price_demand_by_hour(fact(spark, source_dir))


def price_demand_by_borough_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups and median fare per mile per pickup borough and hour."""
    return reports.price_demand_by_borough_hour(*_fz(spark, source_dir))


def speed_by_hour_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median speed in mph per pickup hour and borough: timed trips with distance > 0."""
    return reports.speed_by_hour_borough(*_fz(spark, source_dir))


def duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """[p50, p90, p99] of trip minutes per pickup borough, trips with dropoff after pickup."""
    return reports.duration_percentiles(*_fz(spark, source_dir))


def demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean distance and mean minutes per pickup borough and hour."""
    return reports.demand_profile(*_fz(spark, source_dir))


def trips_with_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with pickup and dropoff zone names and boroughs ('' when unknown)."""
    return reports.trips_with_zones(*_fz(spark, source_dir))


def fleet_share_by_borough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow and green trips and green's share per month and pickup borough."""
    return reports.fleet_share_by_borough_month(*_fz(spark, source_dir))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, share of the month's trips and revenue per month, fleet and payment label."""
    return reports.payment_mix_by_month(fact(spark, source_dir))


def fee_breakdown_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums of every charge component per month and fleet, refunds included."""
    return reports.fee_breakdown_by_month(fact(spark, source_dir))


def revenue_by_vendor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per month, fleet and meter vendor label."""
    return reports.revenue_by_vendor_month(fact(spark, source_dir))


def revenue_by_ratecode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and median fare per fleet and rate code label."""
    return reports.revenue_by_ratecode(fact(spark, source_dir))


def passenger_count_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean total charge per fleet and passenger count (0 includes missing)."""
    return reports.passenger_count_profile(fact(spark, source_dir))


def busiest_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k pickup zone ids with most trips in each fleet, ranked 1..k (ties by id)."""
    return reports.busiest_zones(*_fz(spark, source_dir))


def zone_month_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median revenue per hour per pickup zone name and month, timed trips."""
    return reports.zone_month_rate_trend(*_fz(spark, source_dir))


def od_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup borough and dropoff borough."""
    return reports.od_flows(*_fz(spark, source_dir))


def top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k busiest (pickup id, dropoff id) pairs, with zone names; ties by ids."""
    return reports.top_routes(*_fz(spark, source_dir))


def approx_top_hour_zone_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like top_hour_zone_rate with an approximate median (bounded sketch per group)."""
    return reports.approx_top_hour_zone_rate(*_fz(spark, source_dir))


def approx_rate_by_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median rate (timed trips) and fare per mile (>= 0.1 mi) per fleet, in one scan."""
    return reports.approx_rate_by_fleet(fact(spark, source_dir))


def approx_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and approximate p50, p90, p99 trip minutes per pickup borough."""
    return reports.approx_duration_percentiles(*_fz(spark, source_dir))


def approx_rate_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median revenue per hour per weekday and pickup hour, timed trips."""
    return reports.approx_rate_heatmap(fact(spark, source_dir))


# --- migration ---------------------------------------------------------------


def fleet_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: |E|, |E and G|, |E and Y|, |(E and G) minus Y|."""
    return migration.fleet_migration(fact(spark, source_dir))


def trip_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (fleet, month, signature) rows: the sets the migration reports compare."""
    return migration.trip_signatures(fact(spark, source_dir))


def migrated_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The signatures in E and G but not in Y, one row each."""
    return migration.migrated_signatures(fact(spark, source_dir))


def fleet_migration_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migration counts for every (earlier, later) pair of ``months``, in one scan and one shuffle."""
    return migration.fleet_migration_matrix(fact(spark, source_dir))


def approx_signature_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and approximate distinct signatures per fleet and month (HyperLogLog++)."""
    return migration.approx_signature_counts(fact(spark, source_dir))


# --- quality and metrics ------------------------------------------------------


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade the seven rules over the fact rows and append them to a fresh quality log."""
    log = work_dir(spark, "dq_check_log")
    quality.log_results(quality.quality_checks(fact(spark, source_dir)), log)
    return read_table(spark, log, quality.LOG_SCHEMA)


def quality_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows per rule for every pickup day and fleet, to locate where bad rows come from."""
    return quality.quality_by_day(fact(spark, source_dir))


def quality_by_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The graded checks computed for each fleet's rows alone."""
    return quality.quality_by_fleet(fact(spark, source_dir))


def unknown_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids used by trips that the zone dimension cannot name."""
    return quality.unknown_zone_ids(*_fz(spark, source_dir))


def trailing_window_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet and pickup day: trips and revenue over the n calendar days ending that day."""
    return metrics.trailing_window_metrics(fact(spark, source_dir))


def tip_share_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median tip share of fare per pickup zone name, card trips with fare >= min_fare."""
    return reports.tip_share_by_zone(*_fz(spark, source_dir))


def airport_trip_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips charged an airport fee, per month and fleet: count, fees, revenue, mean distance."""
    return reports.airport_trip_profile(fact(spark, source_dir))


def refund_lines_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund lines (negative total charged) per month, fleet and payment label."""
    return reports.refund_lines_by_month(fact(spark, source_dir))


def zone_hour_supply_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups against dropoffs per zone id and clock hour, with the zone name."""
    return reports.zone_hour_supply_gap(*_fz(spark, source_dir))
