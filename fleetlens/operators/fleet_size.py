"""The fewest cabs that could serve all trips of a day, empty drives included.

A cab can go from one trip to the next if it has time for the empty drive between
them. Each such handover saves a cab, so the least number of cabs is the number of
trips minus the greatest number of handovers: a maximum flow from trip ends to trip
starts.

Spark first merges the trips of a day into counts. Trips that start in the same area
at the same time are alike; so are trips that end in the same area, once their ends
are moved on to the next moment at which it makes a difference. Drives take whole
quarter hours and trips start at quarter hours, so a day has at most 96 such moments
per area however many trips it has, and one task can solve a day.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.demand import START
from fleetlens.operators.rebalancing import haversine_miles

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package

QUARTER = 15 * 60 * 1_000_000  # microseconds, as all times here


def time_of_day(time: Column) -> Column:
    """Microseconds since midnight on the clock; no time zone plays a part."""
    seconds = F.date_part(F.lit("SECOND"), time) * 1_000_000
    return (F.hour(time) * 60 + F.minute(time)).cast("long") * 60_000_000 + seconds.cast("long")


def drive_times(areas: pd.DataFrame, miles_per_hour: float) -> np.ndarray:
    """Time of the empty drive between each pair of areas, in whole quarter hours."""
    lat, lon = areas.centroid_latitude.to_numpy(), areas.centroid_longitude.to_numpy()
    miles = haversine_miles(lat[:, None], lon[:, None], lat, lon)
    quarters = np.ceil(miles / miles_per_hour * 4).astype(np.int64)
    np.fill_diagonal(quarters, 0)
    return quarters * QUARTER


class Handovers:
    """Trip ends and trip starts of one day, and the trips handed over between them.

    Rows are (area, time, trips). The starts are sorted, so from any end a cab reaches
    all later starts of an area from some first one on.
    """

    def __init__(self, ends: np.ndarray, starts: np.ndarray, drives: np.ndarray):
        ends = ends[np.argsort(-ends[:, 1], kind="stable")]  # the latest have the least choice
        starts = starts[np.lexsort((starts[:, 1], starts[:, 0]))]
        bounds = np.searchsorted(starts[:, 0], np.arange(len(drives) + 1))
        self.first = np.empty((len(ends), len(drives)), np.int64)
        for area, (low, high) in enumerate(zip(bounds, bounds[1:])):
            self.first[:, area] = low + np.searchsorted(starts[low:high, 1], ends[:, 1] + drives[ends[:, 0], area])
        self.times = starts[:, 1]
        self.cabs, self.waiting = ends[:, 2].tolist(), starts[:, 2].tolist()
        self.bounds = bounds
        self.latest = bounds[1:] - 1  # the last start of each area that still waits for a cab
        self.served = [{} for _ in self.waiting]  # for each start: how many cabs came from which end

    def serve(self, path: list[tuple[int, int]]) -> None:
        """Hand over along a path of (end, start): each end takes its start from the end after it."""
        (source, _), (_, target) = path[0], path[-1]
        n = min(self.cabs[source], self.waiting[target], *[self.served[start][end] for (_, start), (end, _) in zip(path, path[1:])])
        for (_, start), (end, _) in zip(path, path[1:]):
            self.served[start][end] -= n
            if not self.served[start][end]:
                del self.served[start][end]
        for end, start in path:
            self.served[start][end] = self.served[start].get(end, 0) + n
        self.cabs[source] -= n
        self.waiting[target] -= n
        self.skip_served(int(np.searchsorted(self.bounds, target, "right")) - 1)

    def find_path(self, source: int, seen: np.ndarray, tried: set[int]) -> list[tuple[int, int]] | None:
        """A way to serve one more start from ``source``, if need be by changing who serves others.

        ``seen`` and ``tried`` mark what earlier searches looked at in vain.
        """
        came, queue = {source: None}, [source]
        tried.add(source)
        for end in queue:
            free = np.flatnonzero(self.latest >= self.first[end])
            if len(free):
                path = [(end, int(self.latest[free[0]]))]
                while came[path[0][0]]:
                    path.insert(0, came[path[0][0]])
                return path
            for area in np.flatnonzero(self.first[end] < seen):
                for start in range(self.first[end, area], seen[area]):
                    for other in self.served[start]:
                        if other not in tried:
                            tried.add(other)
                            came[other] = (end, start)
                            queue.append(other)
                seen[area] = self.first[end, area]
        return None

    def serve_in_time_order(self) -> None:
        """Give each start, earliest first, the cabs that got free last: those free for longer can still go anywhere."""
        cabs, areas = np.array(self.cabs), np.repeat(np.arange(len(self.latest)), np.diff(self.bounds))
        for start in np.argsort(self.times, kind="stable").tolist():
            for end in np.flatnonzero((self.first[:, areas[start]] <= start) & (cabs > 0)).tolist():
                n = min(self.cabs[end], self.waiting[start])
                self.served[start][end] = n
                self.cabs[end] -= n
                self.waiting[start] -= n
                cabs[end] -= n
                if not self.waiting[start]:
                    break
        for area in range(len(self.latest)):
            self.skip_served(area)

    def skip_served(self, area: int) -> None:
        while self.latest[area] >= self.bounds[area] and not self.waiting[self.latest[area]]:
            self.latest[area] -= 1

    def most(self) -> int:
        """The greatest number of trips that a cab can take over from another trip."""
        total = sum(self.waiting)
        self.serve_in_time_order()
        seen, tried = self.bounds[1:].copy(), set()
        for source in range(len(self.cabs)):
            while self.cabs[source]:
                looked_at, visited = seen.copy(), set(tried)
                path = self.find_path(source, looked_at, visited)
                if not path:
                    # Nothing reached from here leads on, whatever is served later.
                    seen, tried = looked_at, visited
                    break
                self.serve(path)
        return total - sum(self.waiting)


def minimum_fleet_by_day(trips: DataFrame, areas: DataFrame, miles_per_hour: float = 15.0) -> DataFrame:
    """``trip_date``, ``trips`` and ``min_cabs``: the exact least number of cabs that serve all trips starting that day.

    ``trips`` holds distinct trips. Those without a start, a positive duration, or
    two areas listed in ``areas`` are left out. Empty drives follow the great circle
    between area centroids and take whole quarter hours, none within an area.
    """
    known = areas.select("area_id", "centroid_latitude", "centroid_longitude").toPandas()
    drives = drive_times(known, miles_per_hour)
    place = F.create_map(*[F.lit(int(v)) for at, area in enumerate(known.area_id) for v in (area, at)]) if len(known) else F.lit(None).cast("map<int,int>")
    used = trips.where(F.col(START).isNotNull() & (F.col("trip_seconds") > 0)).select(
        F.to_date(START).alias("trip_date"),
        time_of_day(F.col(START)).alias("start"),
        F.col("trip_seconds").cast("long").alias("seconds"),
        *[F.try_element_at(place, F.col(f"{c}_community_area")).alias(c) for c in ("pickup", "dropoff")],
    )
    used = used.where("pickup is not null and dropoff is not null")
    starts = used.groupBy("trip_date", F.col("pickup").alias("area"), F.col("start").alias("time")).agg(F.count(F.lit(1)).alias("trips"))

    # An end can wait for the next moment that lies whole quarter hours before some start of the day.
    offsets = starts.groupBy("trip_date").agg(F.array_sort(F.collect_set(F.col("time") % QUARTER)).alias("offsets"))
    ends = used.select("trip_date", "dropoff", (F.col("start") + F.col("seconds") * 1_000_000).alias("end")).where(F.col("end") < 96 * QUARTER)
    ends = ends.groupBy("trip_date", "dropoff", "end").agg(F.count(F.lit(1)).alias("trips")).join(offsets, "trip_date")
    over = F.col("end") % QUARTER
    following = F.coalesce(F.get(F.filter("offsets", lambda o: o >= over), F.lit(0)), F.col("offsets")[0] + QUARTER)
    ends = ends.groupBy("trip_date", F.col("dropoff").alias("area"), (F.col("end") - over + following).alias("time")).agg(F.sum("trips").alias("trips"))

    def least_cabs(day: pd.DataFrame) -> pd.DataFrame:
        rows = day[["area", "time", "trips"]].to_numpy(np.int64)
        is_start = day["is_start"].to_numpy(bool)
        n = int(rows[is_start, 2].sum())
        handed = Handovers(rows[~is_start], rows[is_start], drives).most()
        return pd.DataFrame({"trip_date": day["trip_date"].iloc[:1], "trips": n, "min_cabs": n - handed})

    cells = starts.withColumn("is_start", F.lit(True)).unionByName(ends.withColumn("is_start", F.lit(False)))
    return cells.groupBy("trip_date").applyInPandas(least_cabs, "trip_date date, trips long, min_cabs long")
