"""Separate runs over landed records: what each logs, also when one is repeated."""

import datetime as dt

from pyspark.sql import functions as F

from faregrid.sources.tables import read_table
from faregrid.streaming import landings

FIRST, SECOND, THIRD = (dt.datetime(2024, month, 10) for month in (2, 5, 8))


def land(spark, folder, moment, days):
    rows = [(f"yellow_{moment:%Y-%m}.parquet", "yellow", moment.date(), moment, d and dt.datetime.fromisoformat(d), 1.0) for d in days]
    spark.createDataFrame(rows, landings.LANDED_SCHEMA).write.mode("append").parquet(folder)


def test_runs_resume_and_log_once(spark, scratch):
    landing, tables = f"{scratch}/landing", f"{scratch}/tables"
    land(spark, landing, FIRST, ["2024-01-05", "2024-01-05", "2024-01-06", "2008-01-01", None])
    landings.resume_load(spark, landing, tables).awaitTermination()
    land(spark, landing, SECOND, ["2024-04-01", "2024-01-06", "2024-04-01"])
    for _ in range(2):  # the second time nothing is new
        landings.resume_load(spark, landing, tables).awaitTermination()
    land(spark, landing, THIRD, ["2009-01-01"])
    landings.resume_load(spark, landing, tables).awaitTermination()
    want = [(FIRST, 5, 2, 0, 3, 3), (SECOND, 3, 2, 1, 4, 6), (THIRD, 1, 0, 0, 0, 6)]
    assert [tuple(r) for r in landings.logged_runs(spark, tables).collect()] == want
    # as if the second run had stopped after its last step and were repeated
    again = spark.read.schema(landings.LANDED_SCHEMA).parquet(landing).where(F.col("landed_at") == F.lit(SECOND).cast("timestamp_ntz"))
    landings.load_landed(again, 1, tables)
    assert [tuple(r) for r in landings.logged_runs(spark, tables).collect()] == want
    days = read_table(spark, f"{tables}/fact", landings.BY_DAY).groupBy("pickup_date").count().collect()
    assert {str(r["pickup_date"]): r["count"] for r in days} == {"2024-01-05": 2, "2024-01-06": 2, "2024-04-01": 2}
