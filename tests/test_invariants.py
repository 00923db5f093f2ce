"""Laws that tie reports to each other, on the table set with nulls and repeats."""

import pytest
from pyspark.sql import functions as F

from faregrid.operators.signatures import SIGNATURE
from faregrid.plans import jobs, migration, quality, reports


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return jobs.fact(spark, f"{data_dir}/odd")


def totals(df):
    r = df.agg(F.sum("trips_count"), F.sum("total_revenue"), F.sum("total_fare"), F.sum("total_tips")).first()
    return tuple(r)


def test_revenue_reports_agree(spark, data_dir, fact):
    zones = jobs.zone_dimension(spark, f"{data_dir}/odd")
    by_day = totals(reports.revenue_by_day_zone(fact, zones))
    by_week = totals(reports.revenue_by_week(fact))
    by_month = totals(reports.revenue_by_month(fact))
    assert by_day[0] == by_week[0] == by_month[0] == fact.count()
    for a, b in ((by_day, by_week), (by_week, by_month)):
        assert a[1:] == pytest.approx(b[1:], rel=1e-9)


def test_migration_equals_set_operations(fact):
    sigs = migration.trip_signatures(fact)

    def slice_of(fleet, month):
        return sigs.where((F.col("taxi_type") == fleet) & (F.col("trip_month") == month)).select(*SIGNATURE)

    e, g, y = slice_of("yellow", 202401), slice_of("green", 202407), slice_of("yellow", 202407)
    want = (e.count(), e.intersect(g).count(), e.intersect(y).count(), e.intersect(g).subtract(y).count())
    assert tuple(migration.fleet_migration(fact).first()) == want
    assert migration.migrated_signatures(fact).count() == want[3]


def test_quality_by_day_sums_to_checks(fact):
    by_day = quality.quality_by_day(fact)
    sums = by_day.agg(*[F.sum(c).alias(c) for c in by_day.columns[2:]]).first().asDict()
    checks = {r.check_name: (r.total_rows, r.failed_rows) for r in quality.quality_checks(fact).collect()}
    for name, (total, failed) in checks.items():
        assert sums[name] == failed and sums["total_rows"] == total


def test_shares_add_to_one(fact):
    mix = reports.payment_mix_by_month(fact)
    for r in mix.groupBy("month", "taxi_type").agg(F.sum("trip_share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
