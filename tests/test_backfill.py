"""The backfill against its jobs run one day at a time, and after stops between its steps."""

import datetime as dt

from pyspark.sql import functions as F

from faregrid.plans import backfill, loading, metrics, quality
from faregrid.plans.jobs import raw_trips
from faregrid.sources.tables import read_fact, read_table
from faregrid.testing.compare import compare_rows

NOW = dt.datetime(2024, 8, 1, 12)
DAYS = ["2024-01-02", "2024-01-03", "2024-01-05", "2024-04-09"]


def source(spark, data_dir, days):
    rows = raw_trips(spark, f"{data_dir}/odd")
    return rows.where(F.to_date("pickup_datetime").cast("string").isin(days)).cache()


def day_by_day(spark, raw, root):
    """(log rows, metric rows) of the daily load, the hourly checks and the metrics, run in turn."""
    log, summary = [], []
    while (day := loading.next_day(raw, read_fact(spark, f"{root}/fact"))) is not None:
        loading.load_day(raw, f"{root}/fact", day)
        fact = read_fact(spark, f"{root}/fact")
        for rows in (quality.quality_checks(fact, checked_at=NOW), quality.freshness_lag(raw, fact, NOW)):
            log += [(*row, day) for row in rows.collect()]
        summary += [tuple(row) for row in metrics.window_metrics(fact, raw, 7, NOW.date()).collect()]
    return log, summary


def tables(spark, root):
    found = []
    for name, schema in (("log", backfill.DAY_LOG_SCHEMA), ("metrics", metrics.METRICS_SCHEMA)):
        table = read_table(spark, f"{root}/{name}", schema).select(*schema.fieldNames())
        found.append([tuple(row) for row in table.collect()])
    return found


def test_equals_the_jobs_run_day_by_day_after_any_stop(spark, data_dir, scratch):
    raw, some = source(spark, data_dir, DAYS), source(spark, data_dir, DAYS[:2])
    want = day_by_day(spark, raw, f"{scratch}/one-by-one")
    assert len(want[0]) == 8 * len(DAYS)

    def run(rows, name):
        paths = [f"{scratch}/{name}/{table}" for table in ("fact", "log", "metrics")]
        backfill.run_pending_days(spark, rows, *paths, checked_at=NOW)

    run(raw, "at-once")
    loading.catch_up(spark, some, f"{scratch}/stopped/fact")  # as if stopped after the load
    run(raw, "stopped")
    fact = read_fact(spark, f"{scratch}/at-once/fact")  # as if stopped while the log was written: its third day is there
    third = backfill.day_checks(fact, read_table(spark, f"{scratch}/none", backfill.DAY_LOG_SCHEMA), dt.date(2024, 1, 2), dt.date(2024, 4, 9), NOW)
    third.where("loaded_date = '2024-01-05'").write.partitionBy("loaded_date").parquet(f"{scratch}/torn/log")
    loading.catch_up(spark, raw, f"{scratch}/torn/fact")
    run(raw, "torn")
    run(raw, "torn")  # nothing left to do
    for name in ("at-once", "stopped", "torn"):
        for found, rows in zip(tables(spark, f"{scratch}/{name}"), want, strict=True):
            assert compare_rows(found, rows) is None, name


def test_later_days_are_added(spark, data_dir, scratch):
    """The log of earlier days stays as it was, and later days count on from it."""
    paths = [f"{scratch}/{table}" for table in ("fact", "log", "metrics")]
    backfill.run_pending_days(spark, source(spark, data_dir, DAYS[:2]), *paths, checked_at=NOW)
    earlier = tables(spark, scratch)[0]
    backfill.run_pending_days(spark, source(spark, data_dir, DAYS), *paths, checked_at=NOW + dt.timedelta(days=1))
    log = tables(spark, scratch)[0]
    assert len(log) == 8 * len(DAYS)
    assert set(earlier) <= set(log)
    last = {row[1]: row[2:] for row in log if str(row[6]) == DAYS[-1] and row[1] != quality.FRESHNESS_CHECK}
    checks = quality.quality_checks(read_fact(spark, paths[0]), checked_at=NOW).collect()
    assert last == {r["check_name"]: (*tuple(r)[2:], dt.date.fromisoformat(DAYS[-1])) for r in checks}


def test_no_source_rows(spark, data_dir, scratch):
    raw = raw_trips(spark, f"{data_dir}/odd").where("false")
    backfill.run_pending_days(spark, raw, f"{scratch}/fact", f"{scratch}/log", f"{scratch}/metrics")
    assert tables(spark, scratch) == [[], []]
