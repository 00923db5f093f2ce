"""Audited loads over stops and reruns, and quality checks that read changed days only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.operators.conform import fact_rows
from faregrid.plans import audits, loading, quality
from faregrid.sources import tables
from faregrid.sources.tables import read_fact
from faregrid.testing.compare import compare_rows
from tests.trips import raw_df, trip

CHECKED_AT = dt.datetime(2024, 2, 1, 12)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def raw(spark):
    """Made-up trips of four days; one trip in two of the 2nd and the 4th has a negative fare."""
    fares = {1: (5.0, 6.0), 2: (7.0, -7.0), 3: (8.0, 8.0), 4: (9.0, -1.0)}
    return raw_df(spark, [trip(dt.datetime(2024, 1, d, 8), fare_amount=f) for d, pair in fares.items() for f in pair])


def days(df):
    return {r[0].day for r in df.select("pickup_date").distinct().collect()}


def test_failing_days_are_held(spark, scratch, raw):
    fact, held = f"{scratch}/fact", f"{scratch}/held"
    for _ in range(2):  # a second run changes nothing
        audits.load_audited_days(spark, raw, fact, held)
        assert days(read_fact(spark, fact)) == {1, 3} and days(read_fact(spark, held)) == {2, 4}
        both = read_fact(spark, fact).unionByName(read_fact(spark, held))
        assert compare_rows(rows(both), rows(fact_rows(raw))) is None
    report = {r["pickup_date"].day: (r["total_rows"], r["failed_checks"], r["published"]) for r in audits.audit_report(spark, fact, held).collect()}
    assert report == {1: (2, [], True), 2: (2, ["negative_amounts"], False), 3: (2, [], True), 4: (2, ["negative_amounts"], False)}


@pytest.mark.parametrize("moved", range(4))
def test_stopped_audit_resumes(spark, scratch, raw, monkeypatch, moved):
    fact, held, move, calls = f"{scratch}/fact", f"{scratch}/held", tables.move_day, []

    def stopping(*args):
        if len(calls) == moved:
            raise KeyboardInterrupt
        calls.append(move(*args))

    monkeypatch.setattr(tables, "move_day", stopping)
    with pytest.raises(KeyboardInterrupt):
        audits.load_audited_days(spark, raw, fact, held)
    monkeypatch.undo()
    audits.load_audited_days(spark, raw, fact, held)
    assert days(read_fact(spark, fact)) == {1, 3} and days(read_fact(spark, held)) == {2, 4}
    assert read_fact(spark, fact).count() + read_fact(spark, held).count() == 8


def test_no_source_rows_no_audit(spark, scratch, raw):
    audits.load_audited_days(spark, raw.where("false"), f"{scratch}/fact", f"{scratch}/held")
    assert audits.audit_report(spark, f"{scratch}/fact", f"{scratch}/held").count() == 0


def test_only_changed_days_are_counted_again(spark, scratch, raw):
    fact, counts = f"{scratch}/fact", f"{scratch}/counts"

    def same_as_a_full_scan():
        found = audits.checks_of_changed_days(spark, fact, counts, CHECKED_AT)
        return compare_rows(rows(found), rows(quality.quality_checks(read_fact(spark, fact), checked_at=CHECKED_AT))) is None

    assert same_as_a_full_scan()  # no table yet
    loading.load_fact(raw, fact)
    assert len(audits.refresh_day_counts(spark, fact, counts)[1]) == 4
    assert same_as_a_full_scan()
    assert audits.refresh_day_counts(spark, fact, counts)[1] == []
    late = raw.unionByName(raw_df(spark, [trip(dt.datetime(2024, 1, 3, 9), total_amount=900.0)]))
    loading.load_day(late, fact, dt.date(2024, 1, 3))
    assert audits.refresh_day_counts(spark, fact, counts)[1] == [dt.date(2024, 1, 3)]
    assert same_as_a_full_scan()


def test_unchanged_days_are_not_read(spark, scratch, raw):
    fact, counts = f"{scratch}/fact", f"{scratch}/counts"
    loading.load_fact(raw, fact)
    audits.refresh_day_counts(spark, fact, counts)
    # the stored counts stand for the days: made-up ones show up in the result
    wrong = spark.read.parquet(counts).withColumn("total_rows", F.lit(100).cast("long"))
    tables.replace_partitions(wrong.select(*audits.COUNTS_SCHEMA.fieldNames()), f"{scratch}/changed", "pickup_date")
    found = audits.checks_of_changed_days(spark, fact, f"{scratch}/changed", CHECKED_AT)
    assert {r["total_rows"] for r in found.collect()} == {400}
