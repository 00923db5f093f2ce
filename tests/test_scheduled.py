"""Scheduled jobs on lasting tables, run as from the command line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.__main__ import main
from faregrid.functions.measures import trip_seconds
from faregrid.operators.conform import fact_rows
from faregrid.plans import jobs, landings, loading, metrics, quality
from faregrid.sources.tables import read_fact
from tests.trips import raw_df, trip


def test_daily_load_twice_gives_two_days(spark, scratch, data_dir):
    table = f"{scratch}/fact"
    for _ in range(2):
        assert main(["daily_load", f"{data_dir}/odd", "--table", table]) == 0
    days = [r[0] for r in read_fact(spark, table).select("pickup_date").distinct().orderBy("pickup_date").collect()]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    main(["hourly_checks", f"{data_dir}/odd", "--table", table, "--log", f"{scratch}/log"])
    assert spark.read.parquet(f"{scratch}/log").count() == 8
    main(["window_metrics", f"{data_dir}/odd", "--table", table, "--log", f"{scratch}/metrics"])
    assert spark.read.parquet(f"{scratch}/metrics").count() == 2


@pytest.mark.parametrize("broken,left", [("quality_checks", 1), ("freshness_lag", 7)])
def test_one_failing_check_leaves_the_other(spark, scratch, monkeypatch, broken, left):
    def fail(*args, **kwargs):
        raise RuntimeError("made to fail for the test")

    raw = raw_df(spark, [trip(dt.datetime(2024, 1, 2, 8))])
    monkeypatch.setattr(quality, broken, fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        quality.hourly_quality_run(raw, fact_rows(raw), f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log").count() == left


def test_reconciliation_counts_both_sides(spark):
    raw = raw_df(spark, [trip(dt.datetime(2024, 1, day, 8)) for day in (1, 1, 2, 3)])
    fact = fact_rows(raw).where("pickup_date <> DATE'2024-01-02'").dropDuplicates()
    got = [tuple(r) for r in loading.source_fact_reconciliation(raw, fact).orderBy("pickup_date").collect()]
    assert got == [
        (dt.date(2024, 1, 1), "yellow", 2, 1, 1),
        (dt.date(2024, 1, 2), "yellow", 1, 0, 1),
        (dt.date(2024, 1, 3), "yellow", 1, 1, 0),
    ]


def test_latest_source_date_with_an_older_source(spark):
    raw = raw_df(spark, [trip(dt.datetime(2024, 1, 2, 8))])
    assert metrics.latest_source_date(raw, dt.date(2024, 1, 1)) == dt.date(2024, 1, 2)
    assert metrics.latest_source_date(raw, dt.date(2024, 5, 1)) == dt.date(2024, 1, 2)
    assert metrics.latest_source_date(raw.where("false"), dt.date(2024, 5, 1)) is None


def test_trip_seconds_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            F.expr("TIMESTAMP_NTZ'2024-03-10 01:50:00'").alias("pickup_datetime"),
            F.expr("TIMESTAMP_NTZ'2024-03-10 02:10:00'").alias("dropoff_datetime"),
        )
        assert row.select(trip_seconds()).first()[0] == 1200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quarantined_and_clean_rows_are_the_fact_rows(spark, scratch, data_dir):
    fact = jobs.fact(spark, f"{data_dir}/odd")
    landings.split_by_rules(fact, f"{scratch}/bad", f"{scratch}/clean")
    bad, clean = spark.read.parquet(f"{scratch}/bad"), spark.read.parquet(f"{scratch}/clean")
    both = bad.drop("failed_rules").unionByName(clean)
    assert both.count() == fact.count() and both.exceptAll(fact).isEmpty()
    named = {r[0]: r[1] for r in bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()}
    failed = {r.check_name: r.failed_rows for r in quality.quality_checks(fact).collect() if r.failed_rows}
    assert named == failed
