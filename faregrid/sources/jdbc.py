"""Trip tables held in a relational database, read and written through Spark's JDBC source.

Reads are split into one query per pickup day (``predicates``), so a month
is fetched by many tasks in parallel and a single day reads only its rows.
Writes use batched inserts.  The caller supplies the URL, table and
connection properties (user, password, driver) for its own database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def day_predicates(column: str, first: dt.date, last: dt.date) -> list[str]:
    """One ``WHERE`` clause per day from ``first`` to ``last``, as half-open timestamp ranges."""
    out = []
    day = first
    while day <= last:
        nxt = day + dt.timedelta(days=1)
        out.append(f"{column} >= '{day.isoformat()} 00:00:00' AND {column} < '{nxt.isoformat()} 00:00:00'")
        day = nxt
    return out


def read_days(
    spark: SparkSession, url: str, table: str, properties: dict,
    first: dt.date, last: dt.date, column: str = "pickup_datetime",
) -> DataFrame:
    """Rows of ``table`` picked up from ``first`` to ``last``, one partition per day."""
    props = {"fetchsize": "10000", "preferTimestampNTZ": "true", **properties}
    return spark.read.jdbc(url, table, predicates=day_predicates(column, first, last), properties=props)


def append_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 50_000) -> None:
    """Append ``df`` to a database table in batches of ``batch_size`` rows."""
    df.write.jdbc(url, table, mode="append", properties={"batchsize": str(batch_size), **properties})


def replace_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Replace a database table with ``df``, inserting in batches of ``batch_size`` rows."""
    df.write.jdbc(url, table, mode="overwrite", properties={"batchsize": str(batch_size), **properties})
