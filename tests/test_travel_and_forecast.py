"""Travel times against all chains tried out, the accuracy of the forecast, and months that drift apart."""

import datetime as dt
from itertools import product
from statistics import median

import pytest

from faregrid.operators.conform import fact_rows
from faregrid.plans import drift, forecast, jobs, travel
from tests.trips import raw_df, trip

DAY = dt.datetime(2024, 1, 5, 8)


def made_up_trips(spark, *pairs):
    """Trips (from, to, minutes, how many), all made up."""
    return fact_rows(
        raw_df(
            spark,
            [trip(DAY, 60 * m, pickup_location_id=a, dropoff_location_id=b) for a, b, m, n in pairs for _ in range(n)],
        )
    )


def found_times(fact, **kw):
    rows = travel.zone_travel_times(fact, **kw).collect()
    return {(r[0], r[1]): tuple(r)[2:] for r in rows}


def test_chains_fill_in_for_rare_pairs(spark):
    fact = made_up_trips(spark, (1, 2, 10, 10), (2, 3, 5, 10), (3, 4, 5, 10), (2, 4, 10, 12), (1, 3, 90, 9), (4, 4, 3, 10), (5, 5, 3, 9), (264, 1, 1, 20))
    assert found_times(fact) == {
        (1, 2): (600.0, 1, 10),
        (2, 3): (300.0, 1, 10),
        (3, 4): (300.0, 1, 10),
        (2, 4): (600.0, 1, 12),
        (4, 4): (180.0, 1, 10),
        (1, 3): (900.0, 2, 9),
        (1, 4): (1200.0, 2, 0),  # as quick over 2 and 3, but with more pairs
    }


def test_direct_pairs_keep_their_median(spark):
    assert found_times(made_up_trips(spark, (1, 2, 60, 10), (1, 3, 5, 10), (3, 2, 5, 10)))[1, 2] == (3600.0, 1, 10)


def test_no_trips_no_times(spark):
    assert found_times(made_up_trips(spark, (1, 2, 10, 9))) == {}


def test_times_equal_all_chains_tried_out(spark, data_dir):
    fact = jobs.fact(spark, f"{data_dir}/sf0.001")
    trips = {}
    for a, b, start, end in fact.select("pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime").collect():
        if (end - start).total_seconds() >= 60 and not {a, b} & {0, 264, 265}:
            trips.setdefault((a, b), []).append((end - start).total_seconds())
    direct = {pair: (median(secs), 1) for pair, secs in trips.items() if len(secs) >= 3}
    zones, best = sorted({z for pair in direct for z in pair}), dict(direct)
    for k, a, b in product(zones, zones, zones):
        if (a, k) in best and (k, b) in best:
            chain = tuple(map(sum, zip(best[a, k], best[k, b], strict=True)))
            best[a, b] = min(best.get((a, b), chain), chain)
    want = {p: (*direct.get(p, c), len(trips.get(p, ()))) for p, c in best.items() if p in direct or p[0] != p[1]}
    assert found_times(fact, direct_trips=3) == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_plain_average(spark, data_dir, folder):
    fact = jobs.fact(spark, f"{data_dir}/{folder}")
    fact.createOrReplaceTempView("forecast_trips")
    plain = {
        tuple(r)[:3]: r[3]
        for r in spark.sql(
            "SELECT taxi_type, pickup_location_id, hour(pickup_datetime), count(*) / any_value(dates) FROM forecast_trips"
            " JOIN (SELECT taxi_type, count(DISTINCT pickup_date) AS dates FROM forecast_trips"
            " WHERE pickup_date < '2024-07-01' GROUP BY 1) USING (taxi_type) WHERE pickup_date < '2024-07-01' GROUP BY 1, 2, 3"
        ).collect()
    }
    rows = forecast.forecast_pickups(fact).collect()
    assert len(rows) == len({k[:2] for k in plain if k[1]}) * 31 * 24
    assert all(r["expected_pickups"] >= 0 for r in rows)
    error = sum((r["expected_pickups"] - r["actual_pickups"]) ** 2 for r in rows)
    assert error <= 1.01 * sum((plain.get((r[0], r[1], r[3]), 0) - r["actual_pickups"]) ** 2 for r in rows)


def test_forecast_finds_quiet_weekends(spark):
    """Made-up demand: 40 trips at 8 on each weekday, 4 on each day of the weekend."""
    days = [dt.datetime(2024, 6, 3, 8) + dt.timedelta(days=n) for n in range(28)]
    fact = fact_rows(raw_df(spark, [trip(day) for day in days for _ in range(40 if day.weekday() < 5 else 4)]))
    found = {(r["forecast_date"].weekday(), r["pickup_hour"]): r["expected_pickups"] for r in forecast.forecast_pickups(fact).collect()}
    assert found[0, 8] == pytest.approx(40, rel=0.1) and found[6, 8] == pytest.approx(4, rel=0.3) and found[0, 9] == 0


def test_drift_of_known_months(spark):
    months = {1: [1.0, 2.0, None, float("nan")], 4: [2.0, 3.0, 3.0, 3.0], 7: [None, None]}  # made up
    raw = raw_df(spark, [trip(dt.datetime(2024, m, 2), fare_amount=v) for m, values in months.items() for v in values])
    rows = {r["month"]: tuple(r)[3:] for r in drift.column_drift(raw).where("column_name = 'fare_amount'").collect()}
    assert rows == {202404: (202401, 0.0, 0.5, 0.75), 202407: (202404, 1.0, 0.0, None)}
