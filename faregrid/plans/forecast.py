"""Forecast of pickups per fleet, zone, day and hour from earlier months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.plans import jobs
from faregrid.sources.tables import work_dir

#: Days to forecast; trips before the first of them are learned from.
FORECAST_DAYS = (dt.date(2024, 7, 1), dt.date(2024, 7, 31))


def pooled(counts: DataFrame, usual: str, keys: list[str]) -> DataFrame:
    """``counts`` with ``pooled``: ``trips`` drawn towards ``usual`` as far as chance explains the difference.

    If trips came at the usual rate, squared differences would add up to about
    one usual count per row.  What they exceed that by, within ``keys``, is the
    share of each difference that is kept.
    """
    spread = counts.groupBy(*keys).agg(F.count("*").alias("n"), F.expr(f"sum(pow(trips - {usual}, 2) / {usual})").alias("spread"))
    kept = spread.selectExpr(*keys, "IF(spread > n, 1 - n / spread, 0D) AS kept")
    return counts.join(kept, keys).withColumn("pooled", F.expr(f"{usual} + kept * (trips - {usual})"))


def hourly_pickups(fact: DataFrame) -> DataFrame:
    """``trips`` per fleet, zone, day and hour, stored: all that the forecast needs of the fact rows."""
    path = work_dir(fact.sparkSession, "hourly-pickups")
    fact.groupBy("taxi_type", "pickup_location_id", "pickup_date", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count("*").alias("trips")
    ).write.parquet(path)
    return fact.sparkSession.read.parquet(path)


def covered_days(learned: DataFrame) -> DataFrame:
    """Days on which a fleet has at least a twentieth of its median daily trips.

    Others hold only trips that strayed in from the file of the month beside them.
    """
    daily = learned.groupBy("taxi_type", "pickup_date").agg(F.sum("trips").alias("day_trips"))
    usual = daily.groupBy("taxi_type").agg(F.median("day_trips").alias("usual"))  # one row per calendar day
    return daily.join(usual, "taxi_type").where("20 * day_trips >= usual").select("taxi_type", "pickup_date")


def forecast_pickups(fact: DataFrame, first: dt.date = FORECAST_DAYS[0], last: dt.date = FORECAST_DAYS[1]) -> DataFrame:
    """Expected and actual pickups of every hour from ``first`` to ``last``, for each fleet and zone with earlier trips.

    Expected are the zone's average pickups in that hour of the day, times how
    far the fleet's demand in that hour differs on that weekday.  Both are drawn
    towards what the fleet as a whole shows, so that chance differences of
    zones and weekdays with few trips are not taken for a pattern.
    Id 0, a missing zone, is left out.  Trips from ``first`` on change the
    actual pickups only.
    """
    fleet, hour, zone = ["taxi_type"], ["taxi_type", "pickup_hour"], ["taxi_type", "pickup_location_id"]
    trips = hourly_pickups(fact)
    earlier = trips.where(F.col("pickup_date") < F.lit(first))
    days = covered_days(earlier)
    learned = earlier.join(days, ["taxi_type", "pickup_date"])
    n_days = days.groupBy(*fleet).agg(F.count("*").alias("days"))
    n_weekdays = days.groupBy(*fleet, F.weekday("pickup_date").alias("weekday")).agg(F.count("*").alias("weekday_days"))
    by_hour = learned.groupBy(*hour).agg(F.sum("trips").alias("hour_trips"))

    by_weekday = learned.groupBy(*hour, F.weekday("pickup_date").alias("weekday")).agg(F.sum("trips").alias("trips"))
    weekday_hours = (
        by_hour.join(n_days, fleet)
        .join(n_weekdays, fleet)
        .join(by_weekday, [*hour, "weekday"], "left")
        .fillna(0, ["trips"])
        .withColumn("usual", F.expr("hour_trips * weekday_days / days"))
    )
    factors = pooled(weekday_hours, "usual", fleet).selectExpr(*hour, "weekday", "pooled / usual AS factor")

    zones = earlier.where("pickup_location_id != 0").select(*zone).distinct()
    totals = learned.groupBy(*zone).agg(F.sum("trips").alias("zone_trips"))
    fleets = by_hour.groupBy(*fleet).agg(F.sum("hour_trips").alias("fleet_trips"))
    zone_hours = (
        zones.join(totals, zone)
        .join(by_hour.join(fleets, fleet), fleet)
        .join(learned.groupBy(*zone, "pickup_hour").agg(F.sum("trips").alias("trips")), [*zone, "pickup_hour"], "left")
        .fillna(0, ["trips"])
        .withColumn("usual", F.expr("zone_trips * hour_trips / fleet_trips"))
    )
    rates = pooled(zone_hours, "usual", fleet).join(n_days, fleet).selectExpr(*zone, "pickup_hour", "pooled / days AS rate")

    slots = (
        zones.withColumn("forecast_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("weekday", F.weekday("forecast_date"))
    )
    actual = trips.withColumnsRenamed({"pickup_date": "forecast_date", "trips": "actual"})
    return (
        slots.join(rates, [*zone, "pickup_hour"], "left")
        .join(factors, [*hour, "weekday"], "left")
        .join(actual, [*zone, "forecast_date", "pickup_hour"], "left")
        .selectExpr(
            *zone,
            "forecast_date",
            "pickup_hour",
            "coalesce(rate, 0D) * coalesce(factor, 1D) AS expected_pickups",
            "coalesce(actual, 0) AS actual_pickups",
        )
    )


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_pickups(jobs.fact(spark, source_dir))
