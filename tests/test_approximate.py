"""Approximate reports against exact answers, and time-stamped logs against direct counts."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.functions.measures import duration_minutes, fare_per_mile, is_timed, revenue_per_hour
from faregrid.operators.lookup import with_pickup_zone
from faregrid.plans import jobs, migration, quality, reports
from faregrid.plans.reference_sql import reference_sql
from faregrid.testing.compare import compare_rows, duckdb_tables


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def sorted_values(df, keys, value):
    groups = {}
    for r in df.select(*keys, value.alias("v")).where(F.col("v").isNotNull()).collect():
        groups.setdefault(tuple(r[:-1]), []).append(r[-1])
    return {k: sorted(v) for k, v in groups.items()}


def within_rank(values, got, q, tol=0.01):
    """Some position of ``got`` in ``values`` lies within tol * n of q * n."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi - 1)
    return abs(nearest - target) <= tol * n + 1


def test_approx_rate_heatmap(spark, source):
    fact = jobs.fact(spark, source)
    rows = fact.where(is_timed()).withColumn("dow", F.weekday("pickup_datetime") + 1)
    exact = sorted_values(rows.withColumn("h", F.hour("pickup_datetime")), ["dow", "h"], revenue_per_hour())
    out = reports.approx_rate_heatmap(fact).collect()
    assert len(out) == len(exact)
    for r in out:
        vals = exact[(r.day_of_week, r.pickup_hour)]
        assert r.total_trips == len(vals)
        assert within_rank(vals, r.median_hourly_rate, 0.5)


def test_approx_rate_by_fleet(spark, source):
    fact = jobs.fact(spark, source)
    rates = sorted_values(fact.where(is_timed()), ["taxi_type"], revenue_per_hour())
    miles = sorted_values(fact.where(F.col("trip_distance") >= 0.1), ["taxi_type"], fare_per_mile())
    for r in reports.approx_rate_by_fleet(fact).collect():
        assert r.timed_trips == len(rates[(r.taxi_type,)]) and r.mile_trips == len(miles[(r.taxi_type,)])
        assert within_rank(rates[(r.taxi_type,)], r.median_revenue_per_hour, 0.5)
        assert within_rank(miles[(r.taxi_type,)], r.median_revenue_per_mile, 0.5)


def test_approx_duration_percentiles(spark, source):
    fact, zones = jobs.fact(spark, source), jobs.zone_dimension(spark, source)
    rows = with_pickup_zone(fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")), zones, ["borough"])
    exact = sorted_values(rows, ["pickup_borough"], duration_minutes())
    for r in reports.approx_duration_percentiles(fact, zones).collect():
        vals = exact[(r.pickup_borough,)]
        assert r.trips_count == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(vals, got, q)


def test_approx_top_hour_zone_rate(spark, source):
    fact, zones = jobs.fact(spark, source), jobs.zone_dimension(spark, source)
    rows = with_pickup_zone(fact.where(is_timed()), zones, ["zone"]).withColumn("h", F.hour("pickup_datetime"))
    exact = sorted_values(rows, ["h", "pickup_zone"], revenue_per_hour())
    out = reports.approx_top_hour_zone_rate(fact, zones).collect()
    assert len(out) == 50
    for r in out:
        vals = exact[(r.pickup_hour, r.pickup_zone)]
        assert r.trips_count == len(vals) and within_rank(vals, r.median_revenue_per_hour, 0.5)


def test_approx_signature_counts(spark, source):
    fact = jobs.fact(spark, source)
    exact = {
        (r.taxi_type, r.trip_month): r["count"]
        for r in migration.trip_signatures(fact).groupBy("taxi_type", "trip_month").count().collect()
    }
    trips = {
        (r.taxi_type, r.trip_month): r["count"]
        for r in migration.signature_rows(fact).groupBy("taxi_type", "trip_month").count().collect()
    }
    out = migration.approx_signature_counts(fact).collect()
    assert {(r.taxi_type, r.trip_month) for r in out} == set(exact)
    for r in out:
        key = (r.taxi_type, r.trip_month)
        assert r.trips_count == trips[key]
        assert abs(r.approx_signatures - exact[key]) <= 0.05 * exact[key]


def test_quality_checks_match_direct_counts(spark, source):
    at = dt.datetime(2024, 8, 2, 3, 4, 5)
    got = quality.quality_checks(jobs.fact(spark, source), checked_at=at)
    rows = [tuple(r) for r in got.collect()]
    assert {r[0] for r in rows} == {at}
    # the per-fleet reference SQL, with every fleet taken as one group
    want = duckdb_tables(source).execute(
        reference_sql("quality_by_fleet")
        .replace("SELECT taxi_type, count(*) AS total_rows", "SELECT 'all' AS taxi_type, count(*) AS total_rows")
        .replace("FROM fact GROUP BY 1", "FROM fact")
    ).fetchall()
    assert compare_rows([r[1:] for r in rows], [w[1:] for w in want]) is None


def test_approx_keyword_on_exact_reports(spark, source):
    fact = jobs.fact(spark, source)
    exact = {r.taxi_type: r for r in reports.rate_by_fleet(fact).collect()}
    approx = {r.taxi_type: r for r in reports.rate_by_fleet(fact, approx=True).collect()}
    rates = sorted_values(fact.where(is_timed()), ["taxi_type"], revenue_per_hour())
    for fleet, r in approx.items():
        assert r.trips_count == exact[fleet].trips_count
        assert within_rank(rates[(fleet,)], r.median_revenue_per_hour, 0.5)


def test_command_line_lists_and_runs(spark, source, tmp_path, capsys):
    from faregrid.__main__ import available_jobs, main

    names = available_jobs()
    assert {"top_hour_zone_rate", "stream_load", "catch_up"} <= set(names)
    assert "fact" not in names
    main(["revenue_by_month", source, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == reports.revenue_by_month(jobs.fact(spark, source)).count()


MEDIAN_REPORTS = [
    ("top_hour_zone_rate", True), ("top_zone_fare_per_mile", True), ("tip_ratio_by_payment", False),
    ("top_zones_by_rate", True), ("rate_heatmap", False), ("rate_by_fleet", False),
    ("fare_per_mile_by_fleet", False), ("rate_by_day_type", False), ("rate_by_hour", False),
    ("zone_month_rate_trend", True), ("price_demand_by_hour", False), ("price_demand_by_borough_hour", True),
    ("speed_by_hour_borough", True), ("duration_percentiles", True), ("revenue_by_ratecode", False),
    ("tip_share_by_zone", True),
]


@pytest.mark.parametrize("name,needs_zones", MEDIAN_REPORTS)
def test_every_median_report_has_an_approximate_mode(spark, data_dir, name, needs_zones):
    source = f"{data_dir}/sf0.001"
    fact = jobs.fact(spark, source)
    args = (fact, jobs.zone_dimension(spark, source)) if needs_zones else (fact,)
    exact = getattr(reports, name)(*args)
    approx = getattr(reports, name)(*args, approx=True)
    assert approx.columns == exact.columns and approx.dtypes == exact.dtypes
    counts = [c for c in exact.columns if c.endswith(("count", "trips"))]
    if counts and not name.startswith("top_"):
        keys = [c for c in exact.columns if c not in counts and not c.startswith(("median", "total", "duration"))]
        assert sorted(tuple(r) for r in exact.select(*keys, *counts).collect()) == sorted(
            tuple(r) for r in approx.select(*keys, *counts).collect()
        )
