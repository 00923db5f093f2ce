"""Invariants of the day loads, catch-up, repair, staging and sample copy."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.operators.conform import conform_trips, fact_rows
from faregrid.plans import loading
from faregrid.plans.jobs import raw_trips
from faregrid.sources import tables
from faregrid.sources.fleets import FLEET_SCHEMAS, read_fleet, table_path
from faregrid.sources.tables import read_fact, write_days
from faregrid.testing.compare import compare_rows
from tests.trips import raw_df, trip


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def small_raw(spark):
    trips = []
    for day in (1, 2, 2, 4, 5):
        trips.append(trip(dt.datetime(2024, 1, day, 8), fare_amount=float(day)))
    trips.append(trip(dt.datetime(2023, 12, 31, 8)))
    return raw_df(spark, trips)


def test_load_day_twice_equals_once(spark, scratch, small_raw):
    path = f"{scratch}/fact"
    loading.load_day(small_raw, path, dt.date(2024, 1, 2))
    once = rows(read_fact(spark, path))
    loading.load_day(small_raw, path, dt.date(2024, 1, 2))
    loading.load_day(small_raw, path, dt.date(2024, 1, 3))  # no source rows: nothing changes
    assert compare_rows(rows(read_fact(spark, path)), once) is None
    assert len(once) == 2


def test_load_day_replaces_only_its_day(spark, scratch, small_raw):
    path = f"{scratch}/fact"
    loading.load_fact(small_raw, path)
    before = read_fact(spark, path).where(F.col("pickup_date") != dt.date(2024, 1, 2))
    # a late record for the loaded 2nd
    late = small_raw.unionByName(raw_df(spark, [trip(dt.datetime(2024, 1, 2, 23))]))
    loading.load_day(late, path, dt.date(2024, 1, 2))
    after = read_fact(spark, path)
    assert after.where(F.col("pickup_date") == dt.date(2024, 1, 2)).count() == 3
    assert compare_rows(rows(after.where(F.col("pickup_date") != dt.date(2024, 1, 2))), rows(before)) is None


def test_catch_up_equals_repeated_daily_runs(spark, scratch, small_raw):
    daily, caught = f"{scratch}/daily", f"{scratch}/caught"
    loaded = []
    while True:
        try:
            loaded.append(loading.daily_load_run(spark, small_raw, daily))
        except loading.NoDayToLoad:
            break
    assert loaded == [dt.date(2024, 1, d) for d in (1, 2, 4, 5)]
    loading.catch_up(spark, small_raw, caught)
    assert compare_rows(rows(read_fact(spark, caught)), rows(read_fact(spark, daily))) is None
    # the failed run left the table unchanged
    assert read_fact(spark, daily).count() == 5


def test_catch_up_resumes_and_ignores_late_rows(spark, scratch, small_raw):
    path = f"{scratch}/fact"
    loading.load_day(small_raw, path, dt.date(2024, 1, 1))
    loading.load_day(small_raw, path, dt.date(2024, 1, 2))  # a stop after two days
    late = small_raw.unionByName(raw_df(spark, [trip(dt.datetime(2024, 1, 1, 23))]))
    loading.catch_up(spark, late, path)
    got = read_fact(spark, path)
    want = fact_rows(small_raw)
    assert compare_rows(rows(got), rows(want)) is None


def test_repair_partial_days(spark, scratch, small_raw):
    path = f"{scratch}/fact"
    # a crashed load left one of the two trips of the 2nd
    full = fact_rows(small_raw)
    write_days(full.where(F.col("pickup_date") != dt.date(2024, 1, 2)), path)
    write_days(full.where(F.col("pickup_date") == dt.date(2024, 1, 2)).limit(1), path)
    assert loading.repair_partial_days(spark, small_raw, path) == [dt.date(2024, 1, 2)]
    want = full
    assert compare_rows(rows(read_fact(spark, path)), rows(want)) is None
    assert loading.repair_partial_days(spark, small_raw, path) == []


def test_ingest_keeps_every_record(spark, scratch, data_dir):
    source = f"{data_dir}/odd"
    manifest = [(table_path(source, "yellow_trips"), "yellow_tripdata"), (table_path(source, "green_trips"), "green_tripdata")]
    counts = loading.ingest_fleet_files(
        spark, manifest, scratch, {"yellow_tripdata": "yellow", "green_tripdata": "green"}
    )
    got = {r.fleet: r.rows_appended for r in counts.collect()}
    for fleet, table in (("yellow", "yellow_trips"), ("green", "green_trips")):
        original = read_fleet(spark, table_path(source, table), fleet)
        staged = spark.read.schema(FLEET_SCHEMAS[fleet]).parquet(f"{scratch}/{fleet}_tripdata")
        assert got[fleet] == original.count()
        assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0


def test_copy_sample_replaces_with_source_rows(spark, scratch, data_dir):
    raw = raw_trips(spark, f"{data_dir}/sf0.001")
    target = f"{scratch}/copy"
    loading.copy_sample(raw, target, n=10_000)
    loading.copy_sample(raw, target, n=100)
    copied = spark.read.parquet(target)
    assert copied.count() == 100
    assert copied.exceptAll(raw).count() == 0


def test_dedupe_keeps_one_of_each(spark, scratch):
    base = trip(dt.datetime(2024, 1, 2, 8), fare_amount=float("nan"), passenger_count=None)
    other = trip(dt.datetime(2024, 1, 2, 8), fare_amount=1.0000001)
    raw = raw_df(spark, [base, base, base, other, trip(dt.datetime(2024, 1, 2, 8), fare_amount=1.0)])
    loading.dedupe_staging(raw, f"{scratch}/d")
    assert spark.read.parquet(f"{scratch}/d").count() == 3


def test_stopped_catch_up_continues_with_whole_days(spark, scratch, small_raw, monkeypatch):
    path, moved = f"{scratch}/fact", []
    move = tables.move_day

    def stop_after_two(store, source, target):
        if len(moved) == 2:
            raise OSError("stopped")  # made up for the test
        moved.append(target)
        move(store, source, target)

    monkeypatch.setattr(tables, "move_day", stop_after_two)
    with pytest.raises(OSError, match="stopped"):
        loading.catch_up(spark, small_raw, path)
    assert sorted({r.pickup_date.day for r in read_fact(spark, path).collect()}) == [1, 2]
    monkeypatch.setattr(tables, "move_day", move)
    loading.catch_up(spark, small_raw, path)
    assert compare_rows(rows(read_fact(spark, path)), rows(fact_rows(small_raw))) is None


def test_renamed_column_stops_the_load(spark, scratch, data_dir):
    good = read_fleet(spark, table_path(f"{data_dir}/odd", "green_trips"), "green").limit(20)
    good.write.parquet(f"{scratch}/files/a")
    good.withColumnRenamed("total_amount", "total").write.parquet(f"{scratch}/files/b")
    with pytest.raises(ValueError, match="unknown columns .'total'"):
        loading.ingest_fleet_files(
            spark, [(f"{scratch}/files/a", "t"), (f"{scratch}/files/b", "t")], f"{scratch}/staging", {"t": "green"}
        )


def test_small_days_become_one_file_each(spark, scratch):
    late = [trip(dt.datetime(2024, 1, 1 + i % 25, 8), fare_amount=float(i)) for i in range(400)]
    write_days(fact_rows(raw_df(spark, late).repartition(16)), f"{scratch}/fact")
    assert len(read_fact(spark, f"{scratch}/fact").inputFiles()) == 25


def test_zone_csv_load(spark, scratch):
    from faregrid.sources.zones import read_zone_csv

    # made-up zone rows in the lookup file's layout: quoted, 'N/A' markers, a comma inside quotes
    text = (
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"Airfield","Airfield Terminal","Airports"\n'
        '2,"Northbank","Copper Yards, North","Core Zone"\n'
        '3,"Unknown","N/A","N/A"\n'
        '4,"N/A","Beyond Limits",\n'
    )
    path = f"{scratch}/zones.csv"
    with open(path, "w") as fh:
        fh.write(text)
    zones = loading.load_zones(read_zone_csv(spark, path))
    loading.store_zones(zones, f"{scratch}/dim")
    loading.store_zones(zones, f"{scratch}/dim")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/dim").collect())
    assert got == [
        (1, "Airfield", "Airfield Terminal", "Airports"),
        (2, "Northbank", "Copper Yards, North", "Core Zone"),
        (3, "Unknown", "", ""),
        (4, "", "Beyond Limits", ""),
    ]


def test_float32_narrowing(spark):
    raw = raw_df(spark, [trip(dt.datetime(2024, 1, 2, 8), fare_amount=19.99)])
    assert conform_trips(raw).first().fare_amount == 19.99
    assert conform_trips(raw, float32=True).first().fare_amount == pytest.approx(19.98999977, abs=1e-8)


def test_jdbc_day_predicates():
    from faregrid.sources.jdbc import day_predicates

    preds = day_predicates("pickup_datetime", dt.date(2024, 1, 31), dt.date(2024, 2, 1))
    assert preds == [
        "pickup_datetime >= '2024-01-31 00:00:00' AND pickup_datetime < '2024-02-01 00:00:00'",
        "pickup_datetime >= '2024-02-01 00:00:00' AND pickup_datetime < '2024-02-02 00:00:00'",
    ]


def test_ingest_with_nothing_to_load(spark, scratch):
    assert loading.ingest_fleet_files(spark, [], scratch, {}).count() == 0


def test_staging_feeds_the_fact_load(spark, scratch, data_dir):
    source = f"{data_dir}/odd"
    tables = {"yellow_tripdata": "yellow", "green_tripdata": "green"}
    manifest = [(table_path(source, "yellow_trips"), "yellow_tripdata"), (table_path(source, "green_trips"), "green_tripdata")]
    loading.ingest_fleet_files(spark, manifest, f"{scratch}/staging", tables)
    raw = loading.raw_from_staging(spark, f"{scratch}/staging", tables)
    loading.catch_up(spark, raw, f"{scratch}/fact")
    want = fact_rows(raw_trips(spark, source))
    assert compare_rows(rows(read_fact(spark, f"{scratch}/fact")), rows(want)) is None
