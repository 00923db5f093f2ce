"""Driver income that counts the wait for the next passenger.

Trip records say when a cab is hired, not how long it stood free before.  Here
each dropoff leaves a free cab in its zone, and each pickup takes the one of
its fleet that has waited longest.

A zone's queue runs on through the whole year, so a busy zone would be one long
task.  It is cut into days instead.  How many cabs a day passes on depends on
how many it starts with in a simple way: one more for one more, between what an
empty and a full start leave.  Those two outcomes per day are enough to find
every day's true start, and then all days are served at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.measures import is_timed, trip_seconds
from faregrid.plans import jobs
from faregrid.plans.travel import NO_SINGLE_ZONE
from faregrid.sources.tables import work_dir

#: Seconds for which a free cab stays in the zone of its last dropoff.
PATIENCE = 3600
DAY = 86400

ZONE_DAY = ["taxi_type", "zone_id", "day"]


class FreeCabs:
    """The free cabs of one zone and day, longest wait first.

    Cabs from before midnight have negative seconds; the first ``taken`` of them
    were hired before the day began.
    """

    def __init__(self, taken: float):
        self.taken = taken
        self.cabs: deque[list[int]] = deque()

    def pass_second(self, second: int, dropoffs: int, pickups: int) -> tuple[int, int]:
        """Add this second's dropoffs, then serve its pickups: how many met a cab, and the waits' sum."""
        cabs = self.cabs
        while cabs and cabs[0][0] < second - PATIENCE:
            cabs.popleft()
        if second < 0 and self.taken:
            gone = min(self.taken, dropoffs)
            self.taken -= gone
            dropoffs -= gone
        if dropoffs:
            cabs.append([second, dropoffs])
        met = waited = 0
        while pickups and cabs:
            since, free = cabs[0]
            hired = min(free, pickups)
            met += hired
            waited += hired * (second - since)
            pickups -= hired
            if hired == free:
                cabs.popleft()
            else:
                cabs[0][1] -= hired
        return met, waited

    def left_at_midnight(self) -> int:
        return sum(free for since, free in self.cabs if since >= DAY - PATIENCE)


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].tolist() for name in batch.columns), strict=True)


def _day_outcomes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per zone and day: cabs carried over midnight, dropoffs less pickups, and the cabs left after an empty and a full start."""
    found = []
    for key, seconds in groupby(_rows(batches), itemgetter(0, 1, 2)):
        empty, full, carried, gain = FreeCabs(float("inf")), FreeCabs(0), 0, 0
        for *_, second, dropoffs, pickups in seconds:
            empty.pass_second(second, dropoffs, pickups)
            full.pass_second(second, dropoffs, pickups)
            if second < 0:
                carried += dropoffs
            else:
                gain += dropoffs - pickups
        found.append((*key, carried, gain, empty.left_at_midnight(), full.left_at_midnight()))
    yield pd.DataFrame(found, columns=[*ZONE_DAY, "carried", "gain", "least", "most"])


def _day_starts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of the cabs carried into each day were hired before it, following each zone's days in order."""
    found = []
    for _, days in groupby(_rows(batches), itemgetter(0, 1)):
        free = 0
        for fleet, zone, day, carried, gain, least, most in days:
            start = free if carried else 0  # a day after a gap starts without cabs
            found.append((fleet, zone, day, carried - start if carried else 0))
            free = min(max(start + gain, least), most)
    yield pd.DataFrame(found, columns=[*ZONE_DAY, "taken"])


def _met_by_hour(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pickups that met a free cab and those cabs' waits, per zone and hour of the day."""
    totals: dict[tuple, list[int]] = {}
    for (fleet, zone, _, taken), seconds in groupby(_rows(batches), itemgetter(0, 1, 2, 3)):
        free = FreeCabs(taken)
        for *_, second, dropoffs, pickups in seconds:
            met, waited = free.pass_second(second, dropoffs, pickups)
            if met:
                total = totals.setdefault((fleet, zone, second // 3600), [0, 0])
                total[0] += met
                total[1] += waited
    yield pd.DataFrame([(*k, *v) for k, v in totals.items()], columns=["taxi_type", "zone_id", "hour", "met", "waited"])


def _in_order(df: DataFrame, keys: list[str], then: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*ZONE_DAY[:2], *([] if then == "day" else ["day"]), then)


def zone_seconds(fact: DataFrame) -> DataFrame:
    """Dropoffs and pickups per fleet, zone, day and second, with the pickups' revenue and length.

    A day also holds the dropoffs of the hour before it.  However many trips
    there are, a zone and day has at most one row per second.
    """
    events = fact.where(is_timed()).withColumn("secs", trip_seconds()).selectExpr(
        "taxi_type",
        f"""stack(3,
            pickup_location_id, pickup_datetime, 0, 0L, 1L, total_amount, secs,
            dropoff_location_id, dropoff_datetime, 0, 1L, 0L, 0D, 0L,
            IF(hour(dropoff_datetime) * 3600 >= {DAY - PATIENCE}, dropoff_location_id, 0L), dropoff_datetime, 1, 1L, 0L, 0D, 0L
        ) AS (zone_id, at, later, dropoffs, pickups, revenue, secs)""",
    )
    return (
        events.where(~F.col("zone_id").isin(*NO_SINGLE_ZONE))
        .selectExpr(
            "taxi_type",
            "zone_id",
            "date_diff(date(at), DATE '1970-01-01') + later AS day",
            f"hour(at) * 3600 + minute(at) * 60 + int(second(at)) - {DAY} * later AS second",
            "dropoffs",
            "pickups",
            "revenue",
            "secs",
        )
        .groupBy(*ZONE_DAY, "second")
        .agg(*[F.sum(name).alias(name) for name in ("dropoffs", "pickups", "revenue", "secs")])
    )


def income_with_waiting(fact: DataFrame) -> DataFrame:
    """Revenue per hour of trip and wait, per fleet, pickup zone and hour of the day.

    A free cab waits up to an hour.  Pickups that met none count as trips but
    add no wait; where no pickup met one, wait and income are null.
    """
    spark, path = fact.sparkSession, work_dir(fact.sparkSession, "zone-seconds")
    zone_seconds(fact).write.parquet(path)
    seconds = spark.read.parquet(path)
    traffic = seconds.select(*ZONE_DAY, "second", "dropoffs", "pickups")
    keys = "taxi_type string, zone_id long"
    outcomes = _in_order(traffic, ZONE_DAY, "second").mapInPandas(
        _day_outcomes, f"{keys}, day int, carried long, gain long, least long, most long"
    )
    starts = _in_order(outcomes, ZONE_DAY[:2], "day").mapInPandas(_day_starts, f"{keys}, day int, taken long")
    served = traffic.join(starts, ZONE_DAY).select(*ZONE_DAY, "taken", "second", "dropoffs", "pickups")
    met = (
        _in_order(served, ZONE_DAY, "second")
        .mapInPandas(_met_by_hour, f"{keys}, hour int, met long, waited long")
        .groupBy("taxi_type", "zone_id", "hour")
        .agg(F.sum("met").alias("met"), F.sum("waited").alias("waited"))
    )
    trips = (
        seconds.where("pickups > 0")
        .groupBy("taxi_type", "zone_id", F.expr("int(second div 3600)").alias("hour"))
        .agg(*[F.sum(name).alias(name) for name in ("pickups", "revenue", "secs")])
    )
    return trips.join(met, ["taxi_type", "zone_id", "hour"], "left").selectExpr(
        "taxi_type",
        "zone_id AS pickup_location_id",
        "hour AS pickup_hour",
        "pickups AS trips_count",
        "coalesce(met, 0L) AS met_trips",
        "waited / met / 60 AS mean_wait_minutes",
        "revenue / pickups / (secs / pickups + waited / met) * 3600 AS revenue_per_hour",
    )


def hourly_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income with waiting over all trips of a source folder."""
    return income_with_waiting(jobs.fact(spark, source_dir))
