"""Hand-written edge cases of conforming, guards, calendars and grading."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.operators.conform import conform_trips, fact_rows
from faregrid.plans import loading, migration, quality, reports
from faregrid.plans.metrics import trailing_window_metrics, window_metrics
from tests.trips import raw_df, trip, zones_df

D = dt.datetime(2024, 1, 3, 10, 0, 0)


def test_conform_decodes_and_fills(spark):
    rows = [
        trip(D, vendor_id=2, payment_type=0, ratecode_id=99, passenger_count=None, fare_amount=None),
        trip(D, vendor_id=6, payment_type=5, ratecode_id=None, fare_amount=float("nan"), airport_fee=float("nan")),
        trip(D, vendor_id=None, payment_type=None, pickup_location_id=None, airport_fee=None, trip_type=2,
             taxi_type="green"),
    ]
    out = conform_trips(raw_df(spark, rows)).collect()
    assert [r.vendor_id for r in out] == ["VeriFone Inc.", "Unknown", "Unknown"]
    assert [r.payment_type for r in out] == ["Unknown", "Unknown", "Unknown"]
    assert [r.ratecode for r in out] == ["Unknown", "Unknown", "Standard rate"]
    assert [r.fare_amount for r in out] == [0.0, 0.0, 10.0]
    assert [r.airport_fee for r in out] == [0.0, None, None]
    assert out[0].passenger_count == 0 and out[2].pickup_location_id == 0
    assert [r.trip_type for r in out] == [None, None, "2"]
    assert all(r.pickup_date == dt.date(2024, 1, 3) for r in out)


def test_fractional_seconds_are_cut(spark):
    start = dt.datetime(2024, 1, 3, 0, 0, 0, 900000)
    row = trip(start, seconds=59.2)  # dropoff at 00:01:00.1
    fact = conform_trips(raw_df(spark, [row]))
    r = fact.first()
    assert r.pickup_datetime == dt.datetime(2024, 1, 3, 0, 0, 0)
    assert r.dropoff_datetime == dt.datetime(2024, 1, 3, 0, 1, 0)
    assert reports.rate_by_fleet(fact).first().trips_count == 1


def test_duration_guards(spark):
    rows = [trip(D, seconds=s) for s in (-30, 0, 59, 60)]
    fact = conform_trips(raw_df(spark, rows))
    assert reports.rate_by_hour(fact).first().trips_count == 1
    zones = zones_df(spark)
    assert reports.demand_profile(fact, zones).first().trips_count == 2
    q = {r.check_name: r.failed_rows for r in quality.quality_checks(fact).collect()}
    assert q["invalid_duration"] == 2


def test_distance_and_fare_guards(spark):
    dists = [0.0, 0.05, 0.1, 100.0, 100.01]
    fact = conform_trips(raw_df(spark, [trip(D, trip_distance=d) for d in dists]))
    zones = zones_df(spark)
    assert reports.price_demand_by_hour(fact).first().pickup_count == 3
    assert reports.price_demand_by_borough_hour(fact, zones).first().pickup_count == 1
    assert reports.demand_profile(fact, zones).first().trips_count == 4
    q = {r.check_name: r.failed_rows for r in quality.quality_checks(fact).collect()}
    assert q["extreme_distance"] == 1
    fares = conform_trips(raw_df(spark, [trip(D, fare_amount=f) for f in (0.0, 2.49, 2.5)]))
    assert reports.tip_ratio_by_payment(fares).first().trips_count == 1
    assert reports.price_demand_by_borough_hour(fares, zones).first().pickup_count == 2


def test_weeks_start_sunday_and_days_from_monday(spark):
    rows = [trip(dt.datetime(2024, 1, 7, 9)), trip(dt.datetime(2024, 1, 1, 9))]
    fact = conform_trips(raw_df(spark, rows))
    weeks = sorted(r.week for r in reports.revenue_by_week(fact).collect())
    assert weeks == [dt.date(2023, 12, 31), dt.date(2024, 1, 7)]
    days = sorted(r.day_of_week for r in reports.rate_heatmap(fact).collect())
    assert days == [1, 7]
    types = {r.day_type for r in reports.rate_by_day_type(fact).collect()}
    assert types == {"weekday", "weekend"}


def test_zone_lookup_misses_and_shared_names(spark):
    rows = [trip(D, pickup_location_id=i) for i in (None, 2, 3, 4, 5, 99)]
    zones = loading.load_zones(zones_df(spark))
    fact = conform_trips(raw_df(spark, rows))
    got = {r.pickup_zone: r.trips_count for r in reports.revenue_by_day_zone(fact, zones).collect()}
    # ids 2 and 3 share a name; 0, 99 and the 'N/A' zone of 5 all fall under ''
    assert got == {"Beta": 2, "Gamma": 1, "": 3}
    boroughs = {r.pickup_borough for r in reports.demand_profile(fact, zones).collect()}
    assert "" in boroughs and "N/A" not in boroughs
    unknown = {r.location_id: r.in_lookup for r in quality.unknown_zone_ids(fact, zones).collect()}
    assert unknown == {0: False, 4: True, 5: True, 99: False}


def test_top_zones_min_trips(spark):
    rows = [trip(D, pickup_location_id=1)] * 1000 + [trip(D, pickup_location_id=2)] * 1001
    fact = conform_trips(raw_df(spark, rows))
    out = reports.top_zones_by_rate(fact, zones_df(spark)).collect()
    assert [r.pickup_zone for r in out] == ["Beta"]


@pytest.mark.parametrize("failures,status", [(0, "OK"), (1, "WARNING"), (2, "FAIL")])
def test_grading(spark, failures, status):
    rows = [trip(D)] * (100 - failures) + [trip(D, trip_distance=-1.0)] * failures
    fact = conform_trips(raw_df(spark, rows))
    q = {r.check_name: r.status for r in quality.quality_checks(fact).collect()}
    assert q["negative_distance"] == status


@pytest.mark.parametrize("lag,status", [(-1, "OK"), (1, "OK"), (2, "WARNING"), (7, "WARNING"), (8, "FAIL")])
def test_freshness_grades(spark, lag, status):
    loaded = dt.datetime(2024, 1, 10, 12)
    raw = raw_df(spark, [trip(loaded + dt.timedelta(days=lag))])
    fact = conform_trips(raw_df(spark, [trip(loaded)]))
    r = quality.freshness_lag(raw, fact).collect()
    assert len(r) == 1 and r[0].failed_rows == lag and r[0].status == status and r[0].total_rows == 1


def test_empty_fact_table(spark):
    raw = raw_df(spark, [trip(dt.datetime(2023, 12, 31, 23)), trip(dt.datetime(2024, 1, 5, 1))])
    empty = conform_trips(raw).where(F.lit(False))
    checks = quality.quality_checks(empty).collect()
    assert len(checks) == 7 and {r.status for r in checks} == {"OK"} and {r.fail_ratio for r in checks} == {0.0}
    assert quality.freshness_lag(raw, empty).count() == 0
    assert window_metrics(empty, raw).count() == 0
    assert tuple(migration.fleet_migration(empty).first()) == (0, 0, 0, 0)
    assert loading.next_date_to_load(raw, empty).first().next_date == dt.date(2024, 1, 5)


def test_migration_counts_signatures_not_trips(spark):
    jan, jul = dt.datetime(2024, 1, 9, 8), dt.datetime(2024, 7, 9, 8)
    rows = []
    # four signatures: E only, E and G, E and Y, all three; each trip repeated
    for pu, in_g, in_y in [(10, False, False), (11, True, False), (12, False, True), (13, True, True)]:
        rows += [trip(jan, pickup_location_id=pu)] * 3
        if in_g:
            rows += [trip(jul, pickup_location_id=pu, taxi_type="green")] * 2
        if in_y:
            rows += [trip(jul, pickup_location_id=pu)] * 2
    rows += [trip(jan, pickup_location_id=14, payment_type=2), trip(jan, pickup_location_id=15, payment_type=0)]
    fact = conform_trips(raw_df(spark, rows))
    assert tuple(migration.fleet_migration(fact).first()) == (4, 2, 2, 1)
    assert [r.pickup_location_id for r in migration.migrated_signatures(fact).collect()] == [11]
    matrix = {(r.early_month, r.late_month): tuple(r)[2:] for r in migration.fleet_migration_matrix(fact).collect()}
    assert matrix[(202401, 202407)] == (4, 2, 2, 1)
    assert matrix[(202401, 202404)] == (4, 0, 0, 0)


def test_window_runs_forward_from_latest_loaded_day(spark):
    raw = raw_df(spark, [trip(dt.datetime(2024, 1, d, 9)) for d in (9, 10, 11, 12)])
    fact = fact_rows(raw, last=dt.date(2024, 1, 10))
    r = window_metrics(fact, raw, n_days=7).collect()
    assert len(r) == 1
    assert (r[0].window_start, r[0].window_end, r[0].trips_count) == (dt.date(2024, 1, 10), dt.date(2024, 1, 12), 1)


def test_trailing_window_counts_calendar_days(spark):
    days = [1, 2, 2, 9, 15]
    fact = conform_trips(raw_df(spark, [trip(dt.datetime(2024, 1, d, 9), total_amount=float(d)) for d in days]))
    got = {r.pickup_date.day: (r.trips_count, r.total_revenue) for r in trailing_window_metrics(fact, 7).collect()}
    assert got == {1: (1, 1.0), 2: (3, 5.0), 9: (1, 9.0), 15: (2, 24.0)}


def test_busiest_zones_ranks_within_fleet(spark):
    rows = [trip(D, pickup_location_id=i) for i in (1, 1, 2, 2, 3)] + [
        trip(D, pickup_location_id=3, taxi_type="green")
    ]
    out = reports.busiest_zones(conform_trips(raw_df(spark, rows)), zones_df(spark), k=2).collect()
    assert [(r.taxi_type, r.rank, r.pickup_location_id) for r in out] == [
        ("green", 1, 3), ("yellow", 1, 1), ("yellow", 2, 2)
    ]


def test_truncation_ignores_session_time_zone(spark):
    from faregrid.functions.time import hour_start, truncate_to_second

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 02:30:15.75' AS t "  # inside a daylight-saving gap
            "UNION ALL SELECT timestamp_ntz'1969-12-31 23:59:59.5'"
        )
        got = [tuple(r) for r in df.select(truncate_to_second("t"), hour_start("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        (dt.datetime(2024, 3, 10, 2, 30, 15), dt.datetime(2024, 3, 10, 2, 0)),
        (dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1969, 12, 31, 23, 0)),
    ]
