"""The least fleet of a day against matching every trip with every other."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlens.operators.fleet_size import minimum_fleet_by_day

AREAS = [(1, 41.80, -87.60), (2, 41.85, -87.65), (3, 41.95, -87.70), (4, 42.00, -87.90), (9, 41.80, -87.60)]
TRIP_COLUMNS = "trip_id string, trip_start_timestamp timestamp_ntz, trip_seconds int, pickup_community_area int, dropoff_community_area int"


def plain_fleet(trips) -> int:
    """Trips minus a maximum matching, found trip by trip."""
    where = {a: (lat, lon) for a, lat, lon in AREAS}

    def drive(a, b):
        if a == b:
            return 0
        (p, q), (r, s) = (map(math.radians, where[x]) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return math.ceil(2 * 3958.8 * math.asin(math.sqrt(h)) / 15 * 4) * 900

    fits = [[j for j, b in enumerate(trips) if a[1] + dt.timedelta(seconds=a[2] + drive(a[4], b[3])) <= b[1]] for a in trips]
    taken = {}

    def match(i, seen):
        for j in fits[i]:
            if j not in seen:
                seen.add(j)
                if j not in taken or match(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return len(trips) - sum(match(i, set()) for i in range(len(trips)))


@pytest.mark.parametrize("step, busy", [(15, 24), (15, 8), (7, 12)])
def test_least_fleet_equals_matching_of_single_trips(spark, step, busy):
    rng = random.Random(step * busy)
    days = {}
    for day in range(1, 13):
        start = lambda: dt.datetime(2024, 5, day) + dt.timedelta(minutes=step * rng.randrange(busy * 60 // step))
        days[day] = [(f"{day}-{i}", start(), rng.choice([1, 600, 900, 1800, 5000, 90_000]), *rng.choices([1, 2, 3, 4, 9], k=2)) for i in range(10 * day)]
    odd = [("a", None, 60, 1, 2), ("b", dt.datetime(2024, 5, 1), 0, 1, 2), ("c", dt.datetime(2024, 5, 1), None, 1, 2), ("d", dt.datetime(2024, 5, 1), 60, None, 2), ("e", dt.datetime(2024, 5, 1), 60, 1, 77)]
    frame = spark.createDataFrame([t for trips in days.values() for t in trips] + odd, TRIP_COLUMNS)
    areas = spark.createDataFrame(AREAS, "area_id int, centroid_latitude double, centroid_longitude double")
    got = {r.trip_date.day: (r.trips, r.min_cabs) for r in minimum_fleet_by_day(frame, areas).collect()}
    assert got == {day: (len(trips), plain_fleet(trips)) for day, trips in days.items()}


def test_many_trips_of_a_day_take_few_cells(spark):
    areas = spark.createDataFrame(AREAS, "area_id int, centroid_latitude double, centroid_longitude double")
    trips = spark.range(200_000).selectExpr(
        "cast(id as string) trip_id",
        "timestampadd(MINUTE, cast(15 * (id % 90) as int), timestamp_ntz'2024-05-01') trip_start_timestamp",
        "900 trip_seconds", "cast(1 + id % 2 as int) pickup_community_area", "cast(1 + id % 2 as int) dropoff_community_area",
    )
    (day,) = minimum_fleet_by_day(trips, areas).collect()
    # Every quarter hour, the cabs of one quarter hour can take over the next one's trips in their area or the other.
    assert day.trips == 200_000 and 200_000 // 90 <= day.min_cabs <= 2 * (200_000 // 90 + 1)
    assert minimum_fleet_by_day(trips, areas.limit(0)).count() == 0
