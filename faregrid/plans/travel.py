"""Typical travel times between zones, also where too few trips link them directly.

Trips are first reduced to one row per pair of zones.  Chains of pairs are then
found over that table, whose size the number of zones bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.measures import is_timed, trip_seconds
from faregrid.operators.quantiles import grouped_percentiles
from faregrid.plans import jobs
from faregrid.sources.tables import work_dir

#: Ids that name no single zone: missing, unknown, and outside the city.
NO_SINGLE_ZONE = (0, 264, 265)

#: Trips from which on a pair's own median counts as its travel time.
DIRECT_TRIPS = 10

# A chain is one number, half seconds above and its pairs in the lowest bits: sums
# add both up, and the smallest has the least time and, of equal times, the fewest pairs.
LEG_BITS = 12


def shortest_chains(direct: DataFrame) -> DataFrame:
    """The best chain between any two zones that ``direct`` (origin, target, chain) links.

    Each turn adds one direct pair to the end of those chains that the turn
    before found or improved.  It ends when a turn finds no new or better chain.
    """
    spark, path = direct.sparkSession, work_dir(direct.sparkSession, "zone-chains")
    onward = direct.selectExpr("origin AS middle", "target AS further", "chain AS leg")
    best, turn = direct.withColumn("is_new", F.lit(True)), 0
    while True:
        longer = (
            best.where("is_new")
            .join(onward, F.col("target") == F.col("middle"))
            .selectExpr("origin", "further AS target", "NULL AS known", "chain + leg AS chain")
        )
        turn += 1
        best.selectExpr("origin", "target", "chain AS known", "chain").unionByName(longer).groupBy("origin", "target").agg(
            F.min("chain").alias("chain"), F.min("known").alias("known")
        ).selectExpr("origin", "target", "chain", "known IS NULL OR chain < known AS is_new").write.parquet(f"{path}/{turn}")
        best = spark.read.parquet(f"{path}/{turn}")
        if best.where("is_new").isEmpty():
            return best.drop("is_new")


def zone_travel_times(fact: DataFrame, direct_trips: int = DIRECT_TRIPS) -> DataFrame:
    """Median seconds of every pair of zones with enough timed trips, and the quickest chain of such pairs for the others.

    A pair with ``direct_trips`` trips keeps its own median even if a chain is
    quicker.  Each direction is a pair of its own; a zone has a time to itself
    only from its own trips.  Pairs that nothing links have no row.
    """
    path = work_dir(fact.sparkSession, "zone-pairs")
    trips = fact.where(is_timed()).where(
        ~F.col("pickup_location_id").isin(*NO_SINGLE_ZONE) & ~F.col("dropoff_location_id").isin(*NO_SINGLE_ZONE)
    )
    grouped_percentiles(
        trips,
        ["pickup_location_id", "dropoff_location_id"],
        trip_seconds(),
        {"median_seconds": 0.5},
        [F.count("*").alias("trips_count")],
    ).write.parquet(path)
    pairs = fact.sparkSession.read.parquet(path)
    direct = pairs.where(F.col("trips_count") >= direct_trips).selectExpr(
        "pickup_location_id AS origin",
        "dropoff_location_id AS target",
        f"shiftleft(bigint(2 * median_seconds), {LEG_BITS}) + 1 AS chain",
    )
    ends = (F.col("origin") == F.col("pickup_location_id")) & (F.col("target") == F.col("dropoff_location_id"))
    is_direct = f"coalesce(trips_count >= {direct_trips}, false)"
    return (
        shortest_chains(direct)
        .join(pairs, ends, "left")
        .where(f"origin != target OR {is_direct}")
        .selectExpr(
            "origin AS pickup_location_id",
            "target AS dropoff_location_id",
            f"IF({is_direct}, median_seconds, shiftright(chain, {LEG_BITS}) / 2D) AS travel_seconds",
            f"IF({is_direct}, 1, int(chain & {(1 << LEG_BITS) - 1})) AS legs",
            "coalesce(trips_count, 0) AS trips_count",
        )
    )


def travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_travel_times(jobs.fact(spark, source_dir))
