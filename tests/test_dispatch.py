"""Empty ways to pickups against a comparison of every trip with every free cab."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlens.operators.dispatch import nearest_free_cab

AREAS = [(1, 41.80, -87.60), (2, 41.85, -87.65), (3, 41.95, -87.70), (4, 42.00, -87.90)]
AREA_COLUMNS = "area_id int, centroid_latitude double, centroid_longitude double"
TRIP_COLUMNS = "trip_id string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_seconds int, pickup_community_area int, dropoff_community_area int"


def way(a: int, b: int) -> float:
    where = {area: (math.radians(lat), math.radians(lon)) for area, lat, lon in AREAS}
    (p, q), (r, s) = where[a], where[b]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(h))


def plain_version(trips):
    cabs, free = {}, []
    for t in sorted(trips, key=lambda t: (t[2], t[0])):
        before = cabs.get(t[1])
        if before:
            end = before[2] + dt.timedelta(seconds=before[3])
            if dt.timedelta(0) <= t[2] - end <= dt.timedelta(hours=2):
                free.append((end, t[2], before[5], t))
        cabs[t[1]] = t
    found = {}
    for _, start, area, t in free:
        near = [way(a, t[4]) for since, until, a, _ in free if since <= start <= until]
        found[t[0]] = (t[2], t[4], way(area, t[4]), min(near), len(near))
    return found


@pytest.mark.parametrize("step", [900, 1])
def test_nearest_free_cab_equals_plain_version(spark, step):
    rng = random.Random(step)
    start = lambda: dt.datetime(2024, 5, 1, 21) + dt.timedelta(seconds=step * rng.randrange(8 * 3600 // step))
    trips = [(f"t{i}", f"cab{rng.randrange(40)}", start(), rng.choice([1, 899, 900, 1800, 3600]), *rng.choices([1, 2, 3, 4], k=2)) for i in range(400)]
    day = dt.datetime(2024, 5, 1, 22)
    odd = [("a", None, day, 60, 1, 2), ("b", "cab1", None, 60, 1, 2), ("c", "cab1", day, 0, 1, 2), ("d", "cab1", day, None, 1, 2), ("e", "cab1", day, 60, 77, 2), ("f", "cab1", day, 60, 1, None)]
    areas = spark.createDataFrame(AREAS + AREAS[:1], AREA_COLUMNS)
    rows = nearest_free_cab(spark.createDataFrame(trips + odd, TRIP_COLUMNS), areas).collect()
    got, want = {r.trip_id: tuple(r)[1:] for r in rows}, plain_version(trips)
    assert len(rows) == len(got) and got.keys() == want.keys() and len(want) > 100
    for trip, row in want.items():
        assert got[trip][:2] == row[:2] and got[trip][4] == row[4]
        assert got[trip][2:4] == pytest.approx(row[2:4])
        assert got[trip][3] <= got[trip][2]


def test_no_trips_or_areas_give_no_rows(spark):
    trips = spark.createDataFrame([("a", "x", dt.datetime(2024, 5, 1), 60, 1, 2)], TRIP_COLUMNS)
    areas = spark.createDataFrame(AREAS, AREA_COLUMNS)
    assert nearest_free_cab(trips.limit(0), areas).count() == 0
    assert nearest_free_cab(trips, areas.limit(0)).count() == 0
