"""Models of demand, earnings and fares: elasticities, what a zone leads to, and expected fares.

Each first reduces the trips to a table that the number of zones, hours or
fare cells bounds; what is fitted or repeated afterwards runs over that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.measures import fare_per_mile, is_timed, trip_seconds
from faregrid.operators.lookup import with_pickup_zone
from faregrid.operators.quantiles import grouped_percentiles
from faregrid.plans import jobs
from faregrid.sources.tables import work_dir

#: Trips picked up from this day on are audited; fares are learned from earlier ones.
AUDIT_START = dt.date(2024, 7, 1)


def price_elasticity(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough, the slope of ln(pickups) on ln(median fare per mile) over its clock hours.

    Keeps 0.1 <= distance < 100 and fare > 0.  Hours without such trips are no
    observation.  With fewer than two different prices there is no slope, and
    without different demands no correlation.
    """
    trips = with_pickup_zone(
        fact.where("trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount > 0"), zones, ["borough"]
    ).withColumn("pickup_hour", F.hour("pickup_datetime"))
    hours = grouped_percentiles(
        trips, ["pickup_borough", "pickup_date", "pickup_hour"], fare_per_mile(), {"price": 0.5}, [F.count("*").alias("demand")]
    )
    return hours.groupBy("pickup_borough").agg(
        F.count("*").alias("observations"),
        F.expr("IF(min(price) < max(price), regr_slope(ln(demand), ln(price)), NULL)").alias("elasticity"),
        F.expr(
            "IF(min(price) < max(price) AND min(demand) < max(demand), regr_r2(ln(demand), ln(price)), NULL)"
        ).alias("r_squared"),
    )


def zone_earning_potential(fact: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """Expected revenue per hour over ``n`` trips in a row, each starting where the last one ended.

    Every timed trip out of a zone is equally likely.  A driver who ends in a
    zone without timed pickups stops there; waiting is not counted.
    """
    path = work_dir(fact.sparkSession, "zone-flows")
    fact.where(is_timed()).groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        (F.sum(trip_seconds()) / F.lit(3600.0)).alias("hours"),
    ).write.parquet(path)
    flows = fact.sparkSession.read.parquet(path)
    ahead = flows.selectExpr("pickup_location_id AS next_id", "0D AS next_revenue", "0D AS next_hours").distinct()
    for _ in range(n):
        ahead = (
            flows.join(ahead, F.col("dropoff_location_id") == F.col("next_id"), "left")
            .groupBy(F.col("pickup_location_id").alias("id"))
            .agg(
                F.expr("sum(revenue + trips * coalesce(next_revenue, 0D)) / sum(trips)").alias("next_revenue"),
                F.expr("sum(hours + trips * coalesce(next_hours, 0D)) / sum(trips)").alias("next_hours"),
            )
            .withColumnRenamed("id", "next_id")
        )
    counts = flows.groupBy("pickup_location_id").agg(F.sum("trips").alias("trips_count"))
    found = counts.join(ahead, F.col("pickup_location_id") == F.col("next_id"))
    return with_pickup_zone(found, zones, ["zone"]).selectExpr(
        "pickup_location_id",
        "pickup_zone",
        "trips_count",
        "next_revenue AS expected_revenue",
        "next_hours AS expected_hours",
        "next_revenue / next_hours AS revenue_per_hour",
    )


def fare_audit(fact: DataFrame, start: dt.date = AUDIT_START) -> DataFrame:
    """Each trip from ``start`` on beside the fare that earlier trips like it usually had.

    The usual fare is the median of the finest cell that has earlier trips:
    fleet, rate code, half miles and two minutes; then rate code and half
    miles; then all trips.  Keeps trips of 60 seconds or more, 0.1 <= distance
    < 100 and a fare of 2.50 or more.
    """
    trips = (
        fact.where("trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount >= 2.5")
        .withColumn("secs", trip_seconds())
        .where("secs >= 60")
    )
    cells = F.expr(
        """array(
            concat_ws('|', taxi_type, ratecode, int(trip_distance * 2), least(secs, 14400) div 120),
            concat_ws('|', ratecode, int(trip_distance * 2)),
            '')"""
    )
    learned = trips.where(F.col("pickup_date") < F.lit(start)).select("fare_amount", F.explode(cells).alias("cell"))
    path = work_dir(fact.sparkSession, "usual-fares")
    grouped_percentiles(learned, ["cell"], F.col("fare_amount"), {"usual": 0.5}).write.parquet(path)
    usual = fact.sparkSession.read.parquet(path)
    audited = trips.where(F.col("pickup_date") >= F.lit(start)).withColumn("cells", cells)
    for i in range(3):
        level = usual.select(F.col("cell").alias(f"cell{i}"), F.col("usual").alias(f"usual{i}"))
        audited = audited.join(level, F.col("cells")[i] == F.col(f"cell{i}"), "left" if i < 2 else "inner")
    return audited.withColumn("expected_fare", F.coalesce("usual0", "usual1", "usual2")).selectExpr(
        "taxi_type",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "ratecode",
        "trip_distance",
        "fare_amount",
        "expected_fare",
        "fare_amount - expected_fare AS deviation",
    )


def borough_elasticities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price elasticity of demand per pickup borough."""
    return price_elasticity(jobs.fact(spark, source_dir), jobs.zone_dimension(spark, source_dir))


def zone_potentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected revenue per hour of a driver starting in each zone."""
    return zone_earning_potential(jobs.fact(spark, source_dir), jobs.zone_dimension(spark, source_dir))


def audited_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares from July 2024 on beside the usual fare of earlier trips."""
    return fare_audit(jobs.fact(spark, source_dir))
