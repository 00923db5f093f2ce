"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python in the hot path."""

import contextlib
import io
import re

import pytest

from faregrid.plans import jobs, migration, quality


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


def test_floor_reaches_both_scans_and_columns_are_pruned(spark, source):
    text = plan(jobs.revenue_by_month(spark, source))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in text
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2024-01-01T00:00)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(read) == 2 and not any("vendor_id" in r or "payment_type" in r for r in read)


def test_zone_lookup_is_broadcast(spark, source):
    text = plan(jobs.revenue_by_day_zone(spark, source))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("name", [
    "top_hour_zone_rate", "rate_heatmap", "speed_by_hour_borough", "fleet_migration",
    "trips_with_zones", "duration_percentiles", "approx_rate_by_fleet", "quality_by_day",
])
def test_no_python_evaluation(spark, source, name):
    text = plan(getattr(jobs, name)(spark, source))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_quality_rules_share_one_scan(spark, source):
    text = plan(quality.quality_checks(jobs.fact(spark, source)))
    assert scans(text) == 2  # one per fleet file, all seven rules in one aggregate


def test_migration_reads_only_its_months_once(spark, source, scratch):
    from faregrid.plans import loading
    from faregrid.sources.tables import read_fact

    text = plan(migration.fleet_migration(jobs.fact(spark, source)))
    assert scans(text) == 2
    loading.load_fact(jobs.raw_trips(spark, source), scratch)
    stored = plan(migration.fleet_migration(read_fact(spark, scratch)))
    assert scans(stored) == 1
    pruned = [line for line in stored.splitlines() if line.startswith("PartitionFilters")]
    assert pruned and "2024-02-01" in pruned[0] and "2024-07-01" in pruned[0]


def test_day_load_reads_one_day(spark, source):
    from faregrid.operators.conform import conform_trips, day_range
    import datetime as dt

    raw = jobs.raw_trips(spark, source)
    day = dt.date(2024, 1, 31)
    text = plan(conform_trips(raw.where(day_range("pickup_datetime", day, day))))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-31T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2024-02-01T00:00)" in text
