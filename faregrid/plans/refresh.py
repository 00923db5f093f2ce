"""The dashboard refresh: every report built from the same fact rows and written to its own table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from faregrid.plans import jobs, migration, reports
from faregrid.sources.tables import read_fact, replace_table, work_dir

#: Reports over the fact table alone, and those that also name zones.
FACT_REPORTS = (reports.revenue_by_week, reports.revenue_by_month, reports.tip_ratio_by_payment, migration.fleet_migration)
ZONE_REPORTS = (
    reports.revenue_by_day_zone,
    reports.speed_by_hour_borough,
    reports.duration_percentiles,
    reports.demand_profile,
)
#: Reports on revenue per hour share one computation, those on the fare per mile another.
RATE_REPORTS = (reports.rate_heatmap, reports.rate_by_fleet, reports.rate_by_day_type, reports.rate_by_hour)
ZONE_RATE_REPORTS = (reports.top_hour_zone_rate, reports.top_zones_by_rate)
MILE_REPORTS = (reports.fare_per_mile_by_fleet, reports.price_demand_by_hour)
ZONE_MILE_REPORTS = (reports.top_zone_fare_per_mile, reports.price_demand_by_borough_hour)
#: Reports built side by side, so that the last tasks of one leave no cores idle.
REPORTS_AT_ONCE = 4


def refresh_reports(fact: DataFrame, zones: DataFrame, target: str) -> DataFrame:
    """Replace the table ``target``/<report> of every report; returns (report, rows_written).

    ``fact`` should be a stored table: it is read several times, and rows
    that land in between must not make the reports disagree.
    """
    spark = fact.sparkSession

    def write(report: Callable[..., DataFrame], *tables: DataFrame, **shared: reports.SharedMedians) -> tuple[str, int]:
        rows, path = report(*tables, **shared), f"{target}/{report.__name__}"
        replace_table(rows, path)
        return report.__name__, spark.read.schema(rows.schema).parquet(path).count()

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        rates = pool.submit(reports.shared_rates, fact, zones)
        miles = pool.submit(reports.shared_fares_per_mile, fact, zones)
        written = [pool.submit(write, report, fact) for report in FACT_REPORTS]
        written += [pool.submit(write, report, fact, zones) for report in ZONE_REPORTS]
        written += [pool.submit(write, report, fact, shared=rates.result()) for report in RATE_REPORTS]
        written += [pool.submit(write, report, fact, zones, shared=rates.result()) for report in ZONE_RATE_REPORTS]
        written += [pool.submit(write, report, fact, shared=miles.result()) for report in MILE_REPORTS]
        written += [pool.submit(write, report, fact, zones, shared=miles.result()) for report in ZONE_MILE_REPORTS]
    return spark.createDataFrame([report.result() for report in written], "report string, rows_written long")


def refreshed_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact rows once, then refresh all reports from them.

    Every report reads all days, so the rows are stored as they come, not sorted into days.
    """
    table = work_dir(spark, "refresh-fact")
    replace_table(jobs.fact(spark, source_dir), table)
    return refresh_reports(read_fact(spark, table), jobs.zone_dimension(spark, source_dir), work_dir(spark, "reports"))
