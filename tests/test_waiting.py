"""Income with waiting against one plain queue per zone that runs through all days."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from faregrid.operators.conform import fact_rows
from faregrid.plans import waiting
from tests.trips import raw_df, trip

MIDNIGHT = dt.datetime(2024, 3, 2)


def plain_queue(rows):
    """(fleet, zone, hour) -> pickups, pickups that met a cab, and their cabs' waits in seconds."""
    events = []
    for r in rows:
        if (r["dropoff_datetime"] - r["pickup_datetime"]).total_seconds() >= 60:
            events.append((r["dropoff_datetime"], 0, r["taxi_type"], r["dropoff_location_id"]))
            events.append((r["pickup_datetime"], 1, r["taxi_type"], r["pickup_location_id"]))
    free, found = defaultdict(list), defaultdict(lambda: [0, 0, 0.0])
    for at, is_pickup, fleet, zone in sorted(events):
        if zone in (0, 264, 265):
            continue
        cabs = free[fleet, zone]
        if not is_pickup:
            cabs.append(at)
            continue
        cabs[:] = [since for since in cabs if (at - since).total_seconds() <= 3600]
        total = found[fleet, zone, at.hour]
        total[0] += 1
        if cabs:
            total[1] += 1
            total[2] += (at - cabs.pop(0)).total_seconds()
    return {key: tuple(total) for key, total in found.items()}


def found_waits(spark, rows):
    return {
        tuple(r)[:3]: (r["trips_count"], r["met_trips"], pytest.approx((r["mean_wait_minutes"] or 0) * 60 * r["met_trips"]))
        for r in waiting.income_with_waiting(fact_rows(raw_df(spark, rows))).collect()
    }


@pytest.mark.parametrize("seed", range(4))
def test_days_served_apart_equal_one_long_queue(spark, seed):
    """Made-up trips around four midnights, so dense that free cabs are carried from day to day."""
    rng = random.Random(seed)
    rows = [
        trip(
            MIDNIGHT + dt.timedelta(days=rng.randrange(4), seconds=rng.randrange(-5400, 5400, 60)),
            rng.choice([30, 60, 600, 1200, 4000]),
            taxi_type=rng.choice(["yellow", "green"]),
            pickup_location_id=rng.choice([1, 1, 2, 265]),
            dropoff_location_id=rng.choice([1, 1, 2, 2, 0]),
        )
        for _ in range(400)
    ]
    # One zone in which cabs queue up without end over two whole days.
    rows += [trip(MIDNIGHT + dt.timedelta(seconds=300 * i), 300, pickup_location_id=7 + i % 2, dropoff_location_id=7) for i in range(600)]
    want = plain_queue(rows)
    assert found_waits(spark, rows) == want
    rng.shuffle(rows)
    assert found_waits(spark, rows) == want


def test_a_cab_waits_an_hour_and_no_longer(spark):
    def income(wait):
        rows = [trip(MIDNIGHT - dt.timedelta(seconds=1200), 600, pickup_location_id=3, dropoff_location_id=4)]
        rows.append(trip(MIDNIGHT + dt.timedelta(seconds=wait - 600), 1800, pickup_location_id=4, dropoff_location_id=5, total_amount=27.0))
        found = waiting.income_with_waiting(fact_rows(raw_df(spark, rows))).where("pickup_location_id = 4").collect()
        return [tuple(r)[3:] for r in found]

    assert income(3600) == [(1, 1, 60.0, 18.0)]
    assert income(3601) == [(1, 0, None, None)]


def test_no_trips_no_income(spark):
    assert waiting.income_with_waiting(fact_rows(raw_df(spark, []))).count() == 0
