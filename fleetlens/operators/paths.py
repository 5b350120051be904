"""Quickest ways between areas when travel times change with the hour.

Spark reduces all trips to one time per route and hour of day. That table has at most
24 rows per pair of areas, so each task gets it whole and seeks the quickest paths for
some start hours. A cab may wait for a quicker hour, hence arriving earlier somewhere
never means arriving later at the end, and a path can be built area by area.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.demand import START

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package

HOURS, HOUR = 24, 3600
NEVER = np.int64(1) << 60


def leg_times(trips: DataFrame) -> DataFrame:
    """Mean seconds, rounded down, from area to area by start hour, over trips that last and leave their area."""
    legs = trips.where(F.col(START).isNotNull() & (F.col("trip_seconds") > 0) & (F.col("pickup_community_area") != F.col("dropoff_community_area")))
    keys = {"hour": F.hour(START), "from_area": F.col("pickup_community_area"), "to_area": F.col("dropoff_community_area")}
    return legs.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(F.expr("sum(trip_seconds) div count(1)").alias("seconds"))


def with_waiting(legs: np.ndarray) -> np.ndarray:
    """Least time of each leg from the start of each hour on, if the cab may wait for later hours."""
    best = legs.copy()
    for hour in [*range(HOURS)][::-1] * 2:
        best[hour] = np.minimum(best[hour], best[(hour + 1) % HOURS] + HOUR)
    return np.minimum(best, NEVER)


def quickest(legs: np.ndarray, waited: np.ndarray, start_hour: int, source: int) -> tuple[np.ndarray, np.ndarray]:
    """Seconds until arrival in each area after leaving ``source`` at the full hour, and the area before it."""
    n = legs.shape[1]
    arrival, before, done = np.full(n, NEVER), np.full(n, -1), np.zeros(n, bool)
    arrival[source] = 0
    for _ in range(n):
        at = int(np.argmin(np.where(done, NEVER, arrival)))
        now = int(arrival[at])
        if done[at] or now >= NEVER:
            break
        done[at] = True
        hour, into = (start_hour + now // HOUR) % HOURS, now % HOUR
        there = now + np.minimum(legs[hour, at], HOUR - into + waited[(hour + 1) % HOURS, at])
        sooner = there < arrival
        arrival[sooner], before[sooner] = there[sooner], at
    return arrival, before


def quickest_area_paths(trips: DataFrame) -> DataFrame:
    """Least seconds from area to area for each start hour, with a path that takes them.

    ``direct_seconds`` is the time without other areas between, null if no trip went
    that way in that hour. Pairs without any way between them have no row.
    """
    known = leg_times(trips).toPandas()
    areas = np.unique(known[["from_area", "to_area"]].to_numpy(np.int64))
    legs = np.full((HOURS, len(areas), len(areas)), NEVER)
    legs[known.hour, np.searchsorted(areas, known.from_area), np.searchsorted(areas, known.to_area)] = known.seconds
    tables = trips.sparkSession.sparkContext.broadcast((areas, legs, with_waiting(legs)))

    def paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        areas, legs, waited = tables.value
        for hour in (int(h) for frame in frames for h in frame["id"]):
            for source in range(len(areas)):
                arrival, before = quickest(legs, waited, hour, source)
                rows = []
                for target in np.flatnonzero((arrival < NEVER) & (before >= 0)).tolist():
                    path = [target]
                    while path[-1] != source:
                        path.append(int(before[path[-1]]))
                    direct = int(legs[hour, source, target])
                    rows.append((hour, areas[source], areas[target], arrival[target], direct if direct < NEVER else None, areas[path[::-1]].tolist()))
                frame = pd.DataFrame(rows, columns=["start_hour", "from_area", "to_area", "total_seconds", "direct_seconds", "path"])
                yield frame.astype({"direct_seconds": "Int64"})

    schema = "start_hour int, from_area int, to_area int, total_seconds long, direct_seconds long, path array<int>"
    return trips.sparkSession.range(HOURS, numPartitions=HOURS).mapInPandas(paths, schema)
