"""Streams over a landing folder that fills in two steps, with a restart between them."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from faregrid.operators.conform import fact_rows
from faregrid.plans import quality, reports
from faregrid.plans.jobs import raw_trips
from faregrid.sources.tables import read_fact
from faregrid.streaming import aggregates, ingest, load
from faregrid.streaming import jobs as stream_jobs
from faregrid.testing.compare import compare_rows

MONTHS = ("2024-01", "2024-04", "2024-07")


def land(source_dir: str, landing: str, months) -> None:
    """Copy each fleet's records of ``months`` into monthly landing files.

    Records outside the covered months travel with the month they follow, so
    late and stray records land too.
    """
    for fleet, table, ts in (("yellow", "yellow_trips", "tpep_pickup_datetime"), ("green", "green_trips", "lpep_pickup_datetime")):
        t = pq.read_table(f"{source_dir}/{table}.parquet")
        month = pc.strftime(t[ts], format="%Y-%m")
        for i, m in enumerate(MONTHS):
            if m not in months:
                continue
            lo = MONTHS[i] if i else "0000-00"
            hi = MONTHS[i + 1] if i + 1 < len(MONTHS) else "9999-99"
            part = t.filter(pc.and_(pc.greater_equal(month, lo), pc.less(month, hi)))
            pq.write_table(part, f"{landing}/{fleet}_tripdata_{m}.parquet")


@pytest.fixture()
def source(data_dir):
    return f"{data_dir}/odd"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_load_survives_restart(spark, scratch, source):
    landing, fact_path = f"{scratch}/landing", f"{scratch}/fact"
    import os

    os.makedirs(landing)
    land(source, landing, MONTHS[:2])
    args = (spark, landing, fact_path, f"{scratch}/staging", f"{scratch}/ckpt")
    load.stream_load(*args, max_files_per_trigger=1).awaitTermination()
    land(source, landing, MONTHS[2:])
    load.stream_load(*args, max_files_per_trigger=1).awaitTermination()
    load.stream_load(*args).awaitTermination()  # nothing new: no change
    want = fact_rows(raw_trips(spark, source))
    assert compare_rows(rows(read_fact(spark, fact_path)), rows(want)) is None


def test_stream_ingest_exactly_once(spark, scratch, source):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(source, landing, MONTHS[:1])
    for _ in range(2):
        for q in ingest.stream_ingest_fleet_files(spark, landing, f"{scratch}/st", f"{scratch}/ck").values():
            q.awaitTermination()
        land(source, landing, MONTHS)
    for q in ingest.stream_ingest_fleet_files(spark, landing, f"{scratch}/st", f"{scratch}/ck").values():
        q.awaitTermination()
    for fleet, table in (("yellow", "yellow_trips"), ("green", "green_trips")):
        staged = spark.read.parquet(f"{scratch}/st/{fleet}")
        original = spark.read.parquet(f"{source}/{table}.parquet")
        assert staged.count() == original.count()
        assert staged.exceptAll(original).count() == 0


def test_stream_aggregates_and_quality_match_batch(spark, scratch, source):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(source, landing, MONTHS[:1])
    runs = [
        lambda: aggregates.stream_revenue_by_day(spark, landing, f"{scratch}/rev", f"{scratch}/ck_rev"),
        lambda: aggregates.stream_quality(spark, landing, f"{scratch}/log", f"{scratch}/ck_q"),
    ]
    for q in runs:
        q().awaitTermination()
    land(source, landing, MONTHS)
    for q in runs:
        q().awaitTermination()
    fact = fact_rows(raw_trips(spark, source))
    batch = reports.revenue_by_month(fact)  # totals must agree with the daily stream
    streamed = aggregates.latest_rows(spark, f"{scratch}/rev", aggregates.REVENUE_BY_DAY_KEYS)
    assert streamed.agg({"trips_count": "sum"}).first()[0] == batch.agg({"trips_count": "sum"}).first()[0]
    by_day = fact.groupBy("pickup_date", "taxi_type").count()
    assert compare_rows(
        rows(streamed.select("trip_date", "taxi_type", "trips_count")), rows(by_day)
    ) is None
    snap = aggregates.latest_snapshot(spark, f"{scratch}/log").drop("checked_at")
    want = quality.quality_checks(fact).drop("checked_at")
    assert compare_rows(rows(snap), rows(want)) is None


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_streams_read_single_files_and_folders(spark, scratch, source, layout):
    landing = source
    if layout == "folder":
        landing = f"{scratch}/landing"
        for table in ("yellow_trips", "green_trips"):
            spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{landing}/{table}.parquet")
        spark.read.parquet(f"{source}/zone_lookup.parquet").write.parquet(f"{landing}/zone_lookup.parquet")
    fact = fact_rows(raw_trips(spark, source))
    assert stream_jobs.stream_load(spark, landing).count() == fact.count()
    assert stream_jobs.stream_revenue_by_day(spark, landing).agg({"trips_count": "sum"}).first()[0] == fact.count()
    assert stream_jobs.stream_hourly_pickups(spark, landing).agg({"pickups": "sum"}).first()[0] == fact.count()
    assert {r.total_rows for r in stream_jobs.stream_quality(spark, landing).collect()} == {fact.count()}
    staged = {r.fleet: r.rows_staged for r in stream_jobs.stream_ingest_fleet_files(spark, landing).collect()}
    assert staged == {f: spark.read.parquet(f"{source}/{f}_trips.parquet").count() for f in ("yellow", "green")}


def test_retried_batch_is_harmless(spark, scratch, source):
    raw = raw_trips(spark, source)
    first = raw.where("pickup_datetime < TIMESTAMP_NTZ '2024-04-01 00:00:00'")
    second = raw.where("pickup_datetime >= TIMESTAMP_NTZ '2024-04-01 00:00:00'")
    staging, fact_path = f"{scratch}/staging", f"{scratch}/fact"
    load.rebuild_touched_days(first, 0, staging, fact_path)
    load.rebuild_touched_days(second, 1, staging, fact_path)
    once = rows(read_fact(spark, fact_path))
    # the second batch failed after staging and runs again with the same id and rows
    load.rebuild_touched_days(second, 1, staging, fact_path)
    assert compare_rows(rows(read_fact(spark, fact_path)), once) is None
    assert compare_rows(once, rows(fact_rows(raw))) is None


def test_empty_landing_leaves_an_empty_fact_table(spark, scratch):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    load.stream_load(spark, landing, f"{scratch}/fact", f"{scratch}/st", f"{scratch}/ck").awaitTermination()
    assert read_fact(spark, f"{scratch}/fact").count() == 0
