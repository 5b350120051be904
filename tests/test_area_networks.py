"""Quickest paths, demand periods, markets and anomaly scores against plain searches and planted cases."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from fleetlens.operators.anomalies import trip_anomaly_scores
from fleetlens.operators.markets import group_by_modularity, taxi_market_areas
from fleetlens.operators.paths import quickest_area_paths
from fleetlens.operators.periods import area_demand_periods, steady_periods

TRIPS = "trip_start_timestamp timestamp_ntz, trip_seconds int, pickup_community_area int, dropoff_community_area int"


def test_quickest_paths_equal_trying_all_ways(spark):
    rng = random.Random(1)
    rows = [(dt.datetime(2024, 5, 1, rng.choice([0, 1, 7, 8, 9, 23]), 15), rng.choice([50, 900, 5000, 20_000]), *rng.sample([1, 2, 3, 5, 8], 2)) for _ in range(60)]
    odd = [(None, 5, 1, 2), (dt.datetime(2024, 5, 1), 0, 1, 2), (dt.datetime(2024, 5, 1), None, 1, 2), (dt.datetime(2024, 5, 1), 5, None, 2), (dt.datetime(2024, 5, 1), 5, 1, 1)]
    times = {}
    for start, seconds, a, b in rows:
        times.setdefault((start.hour, a, b), []).append(seconds)
    leg = {k: sum(v) // len(v) for k, v in times.items()}

    def arrive(now, a, b):
        """``now`` counts seconds from midnight; leave at once or at a later full hour."""
        leave = [now, *[(now // 3600 + k) * 3600 for k in range(1, 25)]]
        return min((t + leg[t // 3600 % 24, a, b] for t in leave if (t // 3600 % 24, a, b) in leg), default=math.inf)

    want = {}
    for hour in range(24):
        for n in range(2, 6):
            for path in itertools.permutations([1, 2, 3, 5, 8], n):
                now = hour * 3600
                for a, b in zip(path, path[1:]):
                    now = arrive(now, a, b) if now < math.inf else now
                key = hour, path[0], path[-1]
                want[key] = min(want.get(key, math.inf), now - hour * 3600)
    got = {tuple(r[:3]): r for r in quickest_area_paths(spark.createDataFrame(rows + odd, TRIPS)).collect()}
    assert {k: r.total_seconds for k, r in got.items()} == {k: v for k, v in want.items() if v < math.inf}
    for (hour, a, b), r in got.items():
        now = hour * 3600
        for u, v in zip(r.path, r.path[1:]):
            now = arrive(now, u, v)
        assert (r.path[0], r.path[-1], now - hour * 3600) == (a, b, r.total_seconds) and r.direct_seconds == leg.get((hour, a, b))
    assert quickest_area_paths(spark.createDataFrame(odd, TRIPS)).count() == 0


def plain_periods(y, shortest):
    """The cheapest of all ways to cut a short series."""
    price = 3 * math.log(len(y)) * np.mean(np.diff(y) ** 2.0) / 2
    cost = lambda cuts: sum(((np.array(y[i:j]) - np.mean(y[i:j])) ** 2).sum() for i, j in zip(cuts, [*cuts[1:], len(y)])) + price * (len(cuts) - 1)
    ways = [[0, *cuts] for k in range(4) for cuts in itertools.combinations(range(1, len(y)), k) if min(np.diff([0, *cuts, len(y)])) >= shortest]
    least = min(map(cost, ways))
    return min((w for w in ways if math.isclose(cost(w), least, rel_tol=1e-9, abs_tol=1e-12)), key=lambda w: (len(w), w))


def test_periods_are_the_cheapest_cuts():
    rng = random.Random(2)
    found = set()
    for _ in range(60):
        y = [level + rng.randint(0, 2) for level in rng.choices([0, 3, 20], k=4) for _ in range(4)]
        assert steady_periods(y) == plain_periods(y, 4)
        found.add(len(steady_periods(y)))
    assert len(found) > 2 and steady_periods([7] * 52) == [0] and steady_periods([0] * 52) == [0]


def test_planted_changes_of_demand_are_found(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = [(monday + dt.timedelta(weeks=w, days=i % 7), 1, 5, 1) for w in range(52) for i in range(20 if 10 <= w < 30 else 8)]
    rows += [(monday + dt.timedelta(weeks=w), 1, 6, 1) for w in range(52)] + [(monday - dt.timedelta(days=1), 1, 7, 1), (None, 1, 7, 1), (monday + dt.timedelta(weeks=52), 1, 7, 1)]
    areas = spark.range(5, 8).selectExpr("cast(id as int) area_id")
    got = sorted(tuple(r) for r in area_demand_periods(spark.createDataFrame(rows, TRIPS), areas).collect())
    day = lambda w: (monday + dt.timedelta(weeks=w)).date()
    assert got == [(5, day(0), 10, 8.0), (5, day(10), 20, 20.0), (5, day(30), 22, 8.0), (6, day(0), 52, 1.0), (7, day(0), 52, 0.0)]


def test_planted_markets_are_found(spark):
    rng = random.Random(3)
    groups = [[1, 2, 3, 4], [10, 11, 12], [20, 21]]
    pairs = [rng.sample(g, 2) for g in groups for _ in range(200)] + [[rng.choice(groups[0]), rng.choice(groups[1])] for _ in range(20)] + [[5, 5], [None, 1]]
    got = taxi_market_areas(spark.createDataFrame([(None, None, *p) for p in pairs], TRIPS)).collect()
    assert {r.community_area: r.market_area for r in got} == {a: g[0] for g in groups for a in g}
    assert len({r.modularity for r in got}) == 1 and 0.5 < got[0].modularity < 0.7
    assert taxi_market_areas(spark.createDataFrame([(None, None, 5, 5)], TRIPS)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_no_move_or_merger_raises_modularity(seed):
    rng = np.random.default_rng(seed)
    flows = rng.integers(0, 20, (14, 14)) * (rng.random((14, 14)) < 0.4)
    flows = np.triu(flows, 1) + np.triu(flows, 1).T
    flows[0, 1] = flows[1, 0] = 5
    flows = flows[flows.any(1)][:, flows.any(1)]
    value = lambda m: sum(flows[np.ix_(m == k, m == k)].sum() / flows.sum() - (flows[m == k].sum() / flows.sum()) ** 2 for k in np.unique(m))
    market = group_by_modularity(flows)
    changed = [np.where(np.arange(len(market)) == area, to, market) for area in range(len(market)) for to in [*np.unique(market), 99]]
    changed += [np.where(market == a, b, market) for a in np.unique(market) for b in np.unique(market)]
    assert max(map(value, changed)) <= value(market) + 1e-9


def test_planted_odd_trips_are_among_the_highest_scores(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        miles = rng.uniform(0.5, 15)
        rows.append((f"t{i}", int(miles * rng.uniform(120, 300)), miles, 3 + 2.5 * miles, rng.choice([0.0, 2.0]), 0.0, 1.0))
    odd = [("fast", 20, 14.0, 40.0, 0.0, 0.0, 1.0), ("slow", 9000, 0.4, 4.0, 0.0, 0.0, 1.0), ("dear", 600, 2.0, 9000.0, 0.0, 0.0, 1.0), ("far", 90_000, 3000.0, 20.0, 0.0, 0.0, 1.0)]
    none = [("none", *[None] * 6), ("nan", 5, float("nan"), 1.0, 0.0, 0.0, 0.0)]
    frame = spark.createDataFrame(rows + odd + none, "trip_id string, trip_seconds int, trip_miles double, fare double, tips double, tolls double, extras double")
    got = {r.trip_id: r.anomaly_score for r in trip_anomaly_scores(frame).collect()}
    assert len(got) == len(rows) + 6 and all(0 <= s <= 1 for s in got.values())
    ranked = sorted(got, key=got.get, reverse=True)
    top = len(ranked) * 0.05
    assert all(ranked.index(t[0]) < top for t in odd) and ranked.index("none") > top
    assert trip_anomaly_scores(frame.limit(0)).count() == 0
    assert trip_anomaly_scores(frame.where("trip_id = 'none'")).count() == 1
