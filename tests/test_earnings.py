"""Expected fares against the accuracy of one overall median, and the report refresh."""

from statistics import median

import pytest

from faregrid.plans import earnings, jobs, refresh
from faregrid.plans.reference_sql import reference_sql
from faregrid.testing.compare import compare_rows, duckdb_tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_expected_fares_beat_one_median(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    usable = jobs.fact(spark, source).where("trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount >= 2.5").where(
        "dropoff_datetime >= pickup_datetime + INTERVAL 60 SECONDS"
    )
    rows = earnings.audited_fares(spark, source).collect()
    assert len(rows) == usable.where("pickup_date >= '2024-07-01'").count()
    assert all(r["expected_fare"] is not None for r in rows)
    usual = median(r[0] for r in usable.where("pickup_date < '2024-07-01'").select("fare_amount").collect())
    assert median(abs(r["deviation"]) for r in rows) <= 0.75 * median(abs(r["fare_amount"] - usual) for r in rows)


def test_no_earlier_trips_no_audit(spark, data_dir):
    fact = jobs.fact(spark, f"{data_dir}/sf0.001").where("pickup_date >= '2024-07-01'")
    assert earnings.fare_audit(fact).count() == 0


def test_refresh_writes_every_report_and_replaces_it(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    fact, zones = jobs.fact(spark, source), jobs.zone_dimension(spark, source)
    refresh.refresh_reports(fact.where("false"), zones, scratch)
    counts = dict(refresh.refresh_reports(fact, zones, scratch).collect())
    assert len(counts) == 18
    for name in ("top_zones_by_rate", "fleet_migration", "revenue_by_day_zone"):
        stored = [tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").collect()]
        assert len(stored) == counts[name]
        assert compare_rows(stored, [tuple(r) for r in getattr(jobs, name)(spark, source).collect()]) is None


def test_refreshed_reports_equal_their_sql(spark, data_dir, scratch):
    """Also those that share their medians with others."""
    source = f"{data_dir}/sf0.001"
    fact, zones = jobs.fact(spark, source), jobs.zone_dimension(spark, source)
    tables = duckdb_tables(source)
    for row in refresh.refresh_reports(fact, zones, scratch).collect():
        found = spark.read.parquet(f"{scratch}/{row['report']}")
        want = tables.execute(reference_sql(row["report"]))
        assert found.columns == [column[0] for column in want.description]
        diff = compare_rows([tuple(r) for r in found.collect()], want.fetchall())
        assert diff is None, (row["report"], diff)
