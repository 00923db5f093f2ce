"""Revenue, earnings, price, demand and speed reports over the fact table.

Every report takes fact rows (the stored fact table, or rows derived on the
fly from raw trips) and, where it names zones, the zone dimension.  Reports
never pre-clean the fact table: each applies its own guard, as documented.

Shorthand used below:

* secs: whole seconds from pickup to dropoff;
* timed: dropoff after pickup and secs >= 60;
* rate: total_amount / (secs / 3600), revenue per hour of trip;
* per mile: fare_amount / trip_distance.

Medians are exact (the middle value, or the mean of the two middle values)
and computed by ``grouped_percentiles``, which keeps even the largest group
distributed.  Every median report also takes ``approx=True``, which uses a
bounded sketch per group instead (rank error at most n / 10,000); the
``approx_*`` reports are the sketched variants with their own outputs.

Reports that define an order (by date, hour or rank, as documented) sort
their result; the others leave row order open, so no global sort is paid
for output whose order means nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.measures import (
    duration_minutes,
    fare_per_mile,
    is_timed,
    revenue_per_hour,
    speed_mph,
    trip_seconds,
)
from faregrid.functions.time import day_of_week, month_start, week_start_sunday
from faregrid.operators.lookup import with_both_zones, with_pickup_zone, with_zone_attrs
from faregrid.operators.quantiles import (
    DEFAULT_APPROX_ACCURACY,
    Grouping,
    approx_grouped_percentiles,
    grouped_percentiles,
    percentiles_per_grouping,
)
from faregrid.operators.topk import top_k, top_k_per_group
from faregrid.sources.tables import replace_table, work_dir


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _money() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_revenue"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tips"),
    ]


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_hour", F.hour("pickup_datetime"))


def _with_day(df: DataFrame) -> DataFrame:
    day = day_of_week("pickup_datetime")
    return df.withColumns(
        {"day_of_week": day, "day_type": F.when(day.isin(6, 7), F.lit("weekend")).otherwise(F.lit("weekday"))}
    )


def _timed(fact: DataFrame) -> DataFrame:
    return fact.where(is_timed())


def _min_distance(fact: DataFrame, miles: float = 0.1) -> DataFrame:
    return fact.where(F.col("trip_distance") >= miles)


def _is_priced() -> Column:
    return (F.col("trip_distance") >= 0.1) & (F.col("trip_distance") < 100) & (F.col("fare_amount") > 0)


# --- revenue ---------------------------------------------------------------


def revenue_by_day_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day, fleet and pickup zone name; no filter.

    Trips are first reduced per day, fleet and zone id, so the name lookup
    runs over those few rows instead of every trip; ids sharing a name are
    then merged.  Ordered by day, then revenue descending.
    """
    per_id = fact.groupBy("pickup_date", "taxi_type", "pickup_location_id").agg(
        _count("n"), F.sum("total_amount").alias("r"), F.sum("fare_amount").alias("f"),
        F.sum("tip_amount").alias("t"),
    )
    named = with_pickup_zone(per_id, zones, ["zone"])
    out = named.groupBy(F.col("pickup_date").alias("trip_date"), "taxi_type", "pickup_zone").agg(
        F.sum("n").cast("bigint").alias("trips_count"),
        F.sum("r").alias("total_revenue"), F.sum("f").alias("total_fare"), F.sum("t").alias("total_tips"),
    )
    return out.orderBy("trip_date", F.desc("total_revenue"), "taxi_type", "pickup_zone")


def revenue_by_week(fact: DataFrame) -> DataFrame:
    """Trips and revenue per week (starting Sunday) and fleet; no filter."""
    out = fact.groupBy(
        week_start_sunday("pickup_date").alias("week"), "taxi_type"
    ).agg(_count("trips_count"), *_money())
    return out.orderBy("week", "taxi_type")


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Trips and revenue per calendar month and fleet; stray months keep their own rows."""
    out = fact.groupBy(month_start("pickup_date").alias("month"), "taxi_type").agg(
        _count("trips_count"), *_money()
    )
    return out.orderBy("month", "taxi_type")


def revenue_by_vendor_month(fact: DataFrame) -> DataFrame:
    """Trips and revenue per month, fleet and meter vendor label."""
    return (
        fact.groupBy(month_start("pickup_date").alias("month"), "taxi_type", "vendor_id")
        .agg(_count("trips_count"), F.sum("total_amount").alias("total_revenue"))
    )


def revenue_by_ratecode(
    fact: DataFrame, *, approx: bool = False
) -> DataFrame:
    """Trips, revenue and median fare per fleet and rate code label."""
    out = _median(
        fact, ["taxi_type", "ratecode"], F.col("fare_amount"), "median_fare", "trips_count",
        [F.sum("total_amount").alias("total_revenue")], approx=approx,
    )
    return out.select("taxi_type", "ratecode", "trips_count", "total_revenue", "median_fare")


def fee_breakdown_by_month(fact: DataFrame) -> DataFrame:
    """Sums of every charge component per month and fleet, refunds included.

    ``airport_fee`` skips NULLs, so its sum is NULL for a fleet that never has one.
    """
    parts = [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
    ]
    return (
        fact.groupBy(month_start("pickup_date").alias("month"), "taxi_type")
        .agg(_count("trips_count"), *[F.sum(c).alias(c) for c in parts])
    )


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Trips, share of the month's trips and revenue per month, fleet and payment label.

    The share's denominator is a window over the already-aggregated rows (a
    handful per month and fleet), not over trips.
    """
    from pyspark.sql import Window

    agg = fact.groupBy(
        month_start("pickup_date").alias("month"), "taxi_type", "payment_type"
    ).agg(_count("trips_count"), F.sum("total_amount").alias("total_revenue"))
    month_total = F.sum("trips_count").over(Window.partitionBy("month", "taxi_type"))
    return agg.select(
        "month", "taxi_type", "payment_type", "trips_count",
        (F.col("trips_count") / month_total).alias("trip_share"),
        "total_revenue",
    )


def passenger_count_profile(fact: DataFrame) -> DataFrame:
    """Trips and mean total charge per fleet and passenger count (0 includes missing)."""
    return (
        fact.groupBy("taxi_type", "passenger_count")
        .agg(_count("trips_count"), F.avg("total_amount").alias("avg_total_amount"))
    )


# --- earnings per hour and per mile ---------------------------------------


@dataclass(frozen=True)
class SharedMedians:
    """Medians and row counts of one measure for several groupings, computed together and stored.

    Reports on the measure take them as ``shared`` and then read no trips.
    """

    table: DataFrame
    groupings: Sequence[Grouping]

    @classmethod
    def of(cls, rows: DataFrame, value: Column, groupings: Sequence[Grouping]) -> SharedMedians:
        medians = percentiles_per_grouping(rows, groupings, value, {"median": 0.5}, [_count("rows")])
        path = work_dir(rows.sparkSession, "shared-medians")
        replace_table(medians, path)
        return cls(rows.sparkSession.read.schema(medians.schema).parquet(path), groupings)

    def per(self, keys: list[str], median: str, count: str) -> DataFrame:
        number = [list(grouping.keys) for grouping in self.groupings].index(keys)
        return self.table.where(F.col("grouping") == number).select(
            *keys, F.col("rows").alias(count), F.col("median").alias(median)
        )


def shared_rates(fact: DataFrame, zones: DataFrame) -> SharedMedians:
    """Median revenue per hour of timed trips, for all reports on it."""
    keys = [
        ["pickup_hour", "pickup_zone"], ["pickup_zone"], ["day_of_week", "pickup_hour"],
        ["taxi_type"], ["taxi_type", "day_type"], ["pickup_hour"],
    ]
    rows = _with_day(_with_hour(with_pickup_zone(_timed(fact), zones, ["zone"])))
    return SharedMedians.of(rows, revenue_per_hour(), [Grouping(k) for k in keys])


def shared_fares_per_mile(fact: DataFrame, zones: DataFrame) -> SharedMedians:
    """Median fare per mile of trips of at least 0.1 miles, for all reports on it."""
    rows = _with_hour(with_pickup_zone(_min_distance(fact), zones))
    keys = [["taxi_type", "pickup_zone"], ["taxi_type"], ["pickup_hour"]]
    priced = Grouping(["pickup_borough", "pickup_hour"], where=_is_priced())
    return SharedMedians.of(rows, fare_per_mile(), [*(Grouping(k) for k in keys), priced])


def _median(
    rows: DataFrame, keys: list[str], value: Column, median: str, count: str,
    extra: list[Column] | None = None, approx: bool = False, shared: SharedMedians | None = None,
) -> DataFrame:
    """Exact (or, with ``approx``, sketched) median of ``value`` with a row count per group."""
    if shared:
        return shared.per(keys, median, count)
    aggs = [_count(count), *(extra or [])]
    if approx:
        return approx_grouped_percentiles(rows, keys, value, {median: 0.5}, aggs)
    return grouped_percentiles(rows, keys, value, {median: 0.5}, aggs)


def top_hour_zone_rate(
    fact: DataFrame, zones: DataFrame, k: int = 50, *, approx: bool = False, shared: SharedMedians | None = None,
) -> DataFrame:
    """The k pickup hour and zone pairs with the highest median revenue per hour (timed trips)."""
    rows = _with_hour(with_pickup_zone(_timed(fact), zones, ["zone"]))
    out = _median(rows, ["pickup_hour", "pickup_zone"], revenue_per_hour(),
                  "median_revenue_per_hour", "trips_count", approx=approx, shared=shared)
    out = out.select("pickup_hour", "pickup_zone", "median_revenue_per_hour", "trips_count")
    return top_k(out, [F.desc("median_revenue_per_hour"), F.asc("pickup_hour"), F.asc("pickup_zone")], k)


def top_zone_fare_per_mile(
    fact: DataFrame, zones: DataFrame, k: int = 20, *, approx: bool = False, shared: SharedMedians | None = None,
) -> DataFrame:
    """The k fleet and pickup zone pairs with the highest median fare per mile (>= 0.1 mi)."""
    rows = with_pickup_zone(_min_distance(fact), zones, ["zone"])
    out = _median(rows, ["taxi_type", "pickup_zone"], fare_per_mile(),
                  "median_revenue_per_mile", "trips_count", approx=approx, shared=shared)
    out = out.select("taxi_type", "pickup_zone", "median_revenue_per_mile", "trips_count")
    return top_k(out, [F.desc("median_revenue_per_mile"), F.asc("taxi_type"), F.asc("pickup_zone")], k)


def tip_ratio_by_payment(
    fact: DataFrame, min_fare: float = 2.5, *, approx: bool = False,
) -> DataFrame:
    """Median tip share of fare per payment label for fares >= min_fare, with totals.

    Cash tips are mostly unrecorded in the source; that is reported as is.
    """
    rows = fact.where(F.col("fare_amount") >= min_fare)
    out = _median(
        rows, ["payment_type"], F.try_divide(F.col("tip_amount"), F.col("fare_amount")),
        "median_tip_ratio", "trips_count",
        [F.sum("tip_amount").alias("total_tips"), F.sum("fare_amount").alias("total_fare")],
        approx=approx,
    )
    return out.select(
        "payment_type", "trips_count", "median_tip_ratio", "total_tips", "total_fare"
    ).orderBy(F.desc("median_tip_ratio"), "payment_type")


def top_zones_by_rate(
    fact: DataFrame, zones: DataFrame, k: int = 5, min_trips: int = 1000,
    *, approx: bool = False, shared: SharedMedians | None = None,
) -> DataFrame:
    """The k pickup zones with more than ``min_trips`` timed trips and the highest median rate."""
    rows = with_pickup_zone(_timed(fact), zones, ["zone"])
    out = _median(rows, ["pickup_zone"], revenue_per_hour(),
                  "median_revenue_per_hour", "trips_count", approx=approx, shared=shared)
    out = out.where(F.col("trips_count") > min_trips).select(
        "pickup_zone", "median_revenue_per_hour", "trips_count"
    )
    return top_k(out, [F.desc("median_revenue_per_hour"), F.asc("pickup_zone")], k)


def rate_heatmap(fact: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None) -> DataFrame:
    """Median revenue per hour per weekday (Monday = 1) and pickup hour, timed trips."""
    rows = _with_day(_with_hour(_timed(fact)))
    out = _median(rows, ["day_of_week", "pickup_hour"], revenue_per_hour(),
                  "median_hourly_rate", "total_trips", approx=approx, shared=shared)
    return out.select("day_of_week", "pickup_hour", "median_hourly_rate", "total_trips").orderBy(
        "day_of_week", "pickup_hour"
    )


def rate_by_fleet(fact: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None) -> DataFrame:
    """Median revenue per hour per fleet, over every timed trip of the fleet."""
    out = _median(_timed(fact), ["taxi_type"], revenue_per_hour(),
                  "median_revenue_per_hour", "trips_count", approx=approx, shared=shared)
    return out.select("taxi_type", "median_revenue_per_hour", "trips_count")


def fare_per_mile_by_fleet(fact: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None) -> DataFrame:
    """Median fare per mile per fleet for trips of at least 0.1 miles."""
    out = _median(_min_distance(fact), ["taxi_type"], fare_per_mile(),
                  "median_revenue_per_mile", "trips_count", approx=approx, shared=shared)
    return out.select("taxi_type", "median_revenue_per_mile", "trips_count")


def rate_by_day_type(fact: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None) -> DataFrame:
    """Median revenue per hour per fleet on weekdays against weekends (Saturday, Sunday)."""
    out = _median(_with_day(_timed(fact)), ["taxi_type", "day_type"], revenue_per_hour(),
                  "median_revenue_per_hour", "trips_count", approx=approx, shared=shared)
    return out.select("taxi_type", "day_type", "median_revenue_per_hour", "trips_count")


def rate_by_hour(fact: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None) -> DataFrame:
    """Median revenue per hour per pickup hour of the day, timed trips."""
    out = _median(_with_hour(_timed(fact)), ["pickup_hour"], revenue_per_hour(),
                  "median_revenue_per_hour", "trips_count", approx=approx, shared=shared)
    return out.select("pickup_hour", "median_revenue_per_hour", "trips_count").orderBy("pickup_hour")


def zone_month_rate_trend(
    fact: DataFrame, zones: DataFrame, *, approx: bool = False,
) -> DataFrame:
    """Median revenue per hour per pickup zone name and month, timed trips."""
    rows = with_pickup_zone(_timed(fact), zones, ["zone"]).withColumn(
        "month", month_start("pickup_date")
    )
    out = _median(rows, ["pickup_zone", "month"], revenue_per_hour(),
                  "median_revenue_per_hour", "trips_count", approx=approx)
    return out.select("pickup_zone", "month", "median_revenue_per_hour", "trips_count")


# --- price beside demand ---------------------------------------------------


def price_demand_by_hour(fact: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None) -> DataFrame:
    """Pickups and median fare per mile per pickup hour (>= 0.1 mi); no elasticity fit."""
    out = _median(_with_hour(_min_distance(fact)), ["pickup_hour"], fare_per_mile(),
                  "median_price_per_mile", "pickup_count", approx=approx, shared=shared)
    return out.select("pickup_hour", "pickup_count", "median_price_per_mile").orderBy("pickup_hour")


def price_demand_by_borough_hour(
    fact: DataFrame, zones: DataFrame, *, approx: bool = False, shared: SharedMedians | None = None,
) -> DataFrame:
    """Pickups and median fare per mile per pickup borough and hour.

    Keeps 0.1 <= distance < 100 and fare > 0.
    """
    rows = _with_hour(with_pickup_zone(fact.where(_is_priced()), zones, ["borough"]))
    out = _median(rows, ["pickup_borough", "pickup_hour"], fare_per_mile(),
                  "median_price_per_mile", "pickup_count", approx=approx, shared=shared)
    return out.select("pickup_borough", "pickup_hour", "pickup_count", "median_price_per_mile").orderBy(
        "pickup_borough", "pickup_hour"
    )


# --- speed and duration ----------------------------------------------------


def speed_by_hour_borough(
    fact: DataFrame, zones: DataFrame, *, approx: bool = False,
) -> DataFrame:
    """Median speed in mph per pickup hour and borough: timed trips with distance > 0."""
    rows = _timed(fact).where(F.col("trip_distance") > 0)
    rows = _with_hour(with_pickup_zone(rows, zones, ["borough"]))
    out = _median(rows, ["pickup_hour", "pickup_borough"], speed_mph(),
                  "median_speed_mph", "trips_count", approx=approx)
    return out.select("pickup_hour", "pickup_borough", "median_speed_mph", "trips_count").orderBy(
        "pickup_hour", "pickup_borough"
    )


DURATION_PERCENTILES = (0.5, 0.9, 0.99)


def duration_percentiles(
    fact: DataFrame, zones: DataFrame, *, approx: bool = False,
) -> DataFrame:
    """[p50, p90, p99] of trip minutes per pickup borough, trips with dropoff after pickup."""
    rows = with_pickup_zone(
        fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")), zones, ["borough"]
    )
    pcts = {"duration_minutes_p50_p90_p99": list(DURATION_PERCENTILES)}
    if approx:
        out = approx_grouped_percentiles(rows, ["pickup_borough"], duration_minutes(), pcts)
    else:
        out = grouped_percentiles(rows, ["pickup_borough"], duration_minutes(), pcts)
    return out.select("pickup_borough", "duration_minutes_p50_p90_p99")


def demand_profile(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean distance and mean minutes per pickup borough and hour.

    Keeps trips with dropoff after pickup and distance <= 100; no amount limit.
    Sums and counts are reduced per zone id and hour before the borough lookup.
    """
    rows = fact.where(
        (F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("trip_distance") <= 100)
    )
    per_id = _with_hour(rows).groupBy("pickup_location_id", "pickup_hour").agg(
        _count("n"), F.sum("trip_distance").alias("dist"),
        F.sum(trip_seconds().cast("double") / F.lit(60.0)).alias("mins"),
    )
    named = with_pickup_zone(per_id, zones, ["borough"])
    return (
        named.groupBy("pickup_borough", "pickup_hour")
        .agg(F.sum("n").alias("n"), F.sum("dist").alias("dist"), F.sum("mins").alias("mins"))
        .select(
            "pickup_borough", "pickup_hour", F.col("n").cast("bigint").alias("trips_count"),
            (F.col("dist") / F.col("n")).alias("avg_distance_miles"),
            (F.col("mins") / F.col("n")).alias("avg_duration_minutes"),
        )
        .orderBy("pickup_borough", "pickup_hour")
    )


# --- zones and flows -------------------------------------------------------


def trips_with_zones(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Every fact row with pickup and dropoff zone names and boroughs ('' when unknown)."""
    return with_both_zones(fact, zones)


def fleet_share_by_borough_month(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow and green trips and green's share per month and pickup borough.

    Trips are counted per month and zone id first; the borough lookup runs on those counts.
    """
    per_id = fact.groupBy(month_start("pickup_date").alias("month"), "pickup_location_id").agg(
        F.count_if(F.col("taxi_type") == "yellow").alias("y"),
        F.count_if(F.col("taxi_type") == "green").alias("g"),
    )
    named = with_pickup_zone(per_id, zones, ["borough"])
    out = named.groupBy("month", "pickup_borough").agg(
        F.sum("y").cast("bigint").alias("yellow_trips"), F.sum("g").cast("bigint").alias("green_trips")
    )
    return out.withColumn(
        "green_share",
        F.col("green_trips").cast("double") / (F.col("yellow_trips") + F.col("green_trips")),
    )


def busiest_zones(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zone ids with most trips in each fleet, ranked 1..k (ties by id)."""
    agg = fact.groupBy("taxi_type", "pickup_location_id").agg(
        _count("trips_count"), F.sum("total_amount").alias("total_revenue")
    )
    ranked = top_k_per_group(
        agg, ["taxi_type"], [F.desc("trips_count"), F.asc("pickup_location_id")], k
    )
    named = with_pickup_zone(ranked, zones, ["zone"])
    return named.select(
        "taxi_type", F.col("rank").cast("int").alias("rank"), "pickup_location_id",
        "pickup_zone", "trips_count", "total_revenue",
    ).orderBy("taxi_type", "rank")


def od_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup borough and dropoff borough.

    Trips are reduced per (pickup id, dropoff id) first, so both lookups run
    over at most one row per id pair.
    """
    per_pair = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count("n"), F.sum("total_amount").alias("r"), F.sum("trip_distance").alias("dist")
    )
    named = with_both_zones(per_pair, zones)
    return (
        named.groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("n").alias("n"), F.sum("r").alias("total_revenue"), F.sum("dist").alias("dist"))
        .select(
            "pickup_borough", "dropoff_borough", F.col("n").cast("bigint").alias("trips_count"),
            "total_revenue", (F.col("dist") / F.col("n")).alias("avg_distance_miles"),
        )
    )


def top_routes(fact: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (pickup id, dropoff id) pairs, with zone names; ties by ids."""
    agg = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _count("trips_count"), F.sum("total_amount").alias("total_revenue")
    )
    best = top_k(
        agg,
        [F.desc("trips_count"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")],
        k,
    )
    named = with_both_zones(best, zones)
    return named.select(
        "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone",
        "trips_count", "total_revenue",
    ).orderBy(F.desc("trips_count"), "pickup_location_id", "dropoff_location_id")


# --- approximate variants --------------------------------------------------


def approx_top_hour_zone_rate(
    fact: DataFrame, zones: DataFrame, k: int = 50, accuracy: int = DEFAULT_APPROX_ACCURACY
) -> DataFrame:
    """Like top_hour_zone_rate with an approximate median (bounded sketch per group)."""
    rows = _with_hour(with_pickup_zone(_timed(fact), zones, ["zone"]))
    out = approx_grouped_percentiles(
        rows, ["pickup_hour", "pickup_zone"], revenue_per_hour(),
        {"median_revenue_per_hour": 0.5}, [_count("trips_count")], accuracy,
    ).select("pickup_hour", "pickup_zone", "median_revenue_per_hour", "trips_count")
    return top_k(out, [F.desc("median_revenue_per_hour"), F.asc("pickup_hour"), F.asc("pickup_zone")], k)


def approx_rate_by_fleet(fact: DataFrame, accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """Approximate median rate (timed trips) and fare per mile (>= 0.1 mi) per fleet, in one scan."""
    timed = is_timed()
    mile = F.col("trip_distance") >= 0.1
    rate = F.when(timed, revenue_per_hour())
    per_mile = F.when(mile, fare_per_mile())
    return (
        fact.groupBy("taxi_type")
        .agg(
            F.percentile_approx(rate, 0.5, accuracy).cast("double").alias("median_revenue_per_hour"),
            F.count_if(timed).alias("timed_trips"),
            F.percentile_approx(per_mile, 0.5, accuracy).cast("double").alias("median_revenue_per_mile"),
            F.count_if(mile).alias("mile_trips"),
        )
    )


def approx_duration_percentiles(
    fact: DataFrame, zones: DataFrame, accuracy: int = DEFAULT_APPROX_ACCURACY
) -> DataFrame:
    """Trips and approximate p50, p90, p99 trip minutes per pickup borough."""
    rows = with_pickup_zone(
        fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")), zones, ["borough"]
    )
    out = approx_grouped_percentiles(
        rows, ["pickup_borough"], duration_minutes(), {"__p": list(DURATION_PERCENTILES)},
        [_count("trips_count")], accuracy,
    )
    return out.select(
        "pickup_borough", "trips_count",
        F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p99"),
    )


def approx_rate_heatmap(fact: DataFrame, accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """Approximate median revenue per hour per weekday and pickup hour, timed trips."""
    rows = _with_day(_with_hour(_timed(fact)))
    out = approx_grouped_percentiles(
        rows, ["day_of_week", "pickup_hour"], revenue_per_hour(),
        {"median_hourly_rate": 0.5}, [_count("total_trips")], accuracy,
    )
    return out.select("day_of_week", "pickup_hour", "median_hourly_rate", "total_trips")


# --- further views of tipping, airport trips and refunds ---------------------


def tip_share_by_zone(
    fact: DataFrame, zones: DataFrame, min_fare: float = 2.5,
    *, approx: bool = False,
) -> DataFrame:
    """Median tip share of fare per pickup zone name, card trips with fare >= min_fare.

    Only card payments are used: their tips are recorded, cash tips mostly are not.
    """
    rows = fact.where((F.col("payment_type") == "Credit card") & (F.col("fare_amount") >= min_fare))
    rows = with_pickup_zone(rows, zones, ["zone"])
    out = _median(
        rows, ["pickup_zone"], F.try_divide(F.col("tip_amount"), F.col("fare_amount")),
        "median_tip_ratio", "trips_count",
        [F.sum("tip_amount").alias("total_tips"), F.sum("fare_amount").alias("total_fare")],
        approx=approx,
    )
    return out.select("pickup_zone", "trips_count", "median_tip_ratio", "total_tips", "total_fare")


def airport_trip_profile(fact: DataFrame) -> DataFrame:
    """Trips charged an airport fee, per month and fleet: count, fees, revenue, mean distance."""
    rows = fact.where(F.col("airport_fee") > 0)
    return (
        rows.groupBy(month_start("pickup_date").alias("month"), "taxi_type")
        .agg(
            _count("trips_count"),
            F.sum("airport_fee").alias("total_airport_fees"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("trip_distance").alias("avg_distance_miles"),
        )
    )


def refund_lines_by_month(fact: DataFrame) -> DataFrame:
    """Refund lines (negative total charged) per month, fleet and payment label."""
    rows = fact.where(F.col("total_amount") < 0)
    return (
        rows.groupBy(month_start("pickup_date").alias("month"), "taxi_type", "payment_type")
        .agg(_count("refund_lines"), F.sum("total_amount").alias("refunded_amount"))
    )


def zone_hour_supply_gap(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups against dropoffs per zone id and clock hour, with the zone name.

    A trip counts as a pickup in its pickup zone and pickup hour and as a
    dropoff in its dropoff zone and dropoff hour; ``net_arrivals`` =
    dropoffs - pickups shows where cabs accumulate (positive) or are drawn
    away (negative).  Each trip is split into its two ends and reduced per
    zone and hour before the (small) lookup.
    """
    ends = fact.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("pickup_location_id").alias("location_id"),
                    F.hour("pickup_datetime").alias("hour"),
                    F.lit(1).alias("p"), F.lit(0).alias("d"),
                ),
                F.struct(
                    F.col("dropoff_location_id").alias("location_id"),
                    F.hour("dropoff_datetime").alias("hour"),
                    F.lit(0).alias("p"), F.lit(1).alias("d"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    per_zone = ends.groupBy("location_id", "hour").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs")
    )
    named = with_zone_attrs(per_zone, zones, "location_id", {"zone": "zone"})
    return named.select(
        "location_id", "zone", "hour", "pickups", "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net_arrivals"),
    )
