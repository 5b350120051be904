"""How far cabs come empty to a pickup, and how near the nearest free cab was.

A cab is free in the area of its last drop-off until its next trip starts. No trip is
compared with other cabs: Spark counts, for each six hours, the cabs that become free
or taken per area and moment. They have few areas and moments however many trips they
have, so one task can run through it and tell which areas had a free cab whenever a trip
started.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.demand import START
from fleetlens.operators.fleet import finish_time, with_previous
from fleetlens.operators.rebalancing import haversine_miles
from fleetlens.session import reliable_checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package

SPAN = 6 * 3600 * 1_000_000  # microseconds, as all times here


def micros(time: Column) -> Column:
    """Microseconds since 1970 on the clock; no time zone plays a part."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def nearest_free_cab(trips: DataFrame, areas: DataFrame, max_free_hours: float = 2.0) -> DataFrame:
    """One row per trip that a cab took within ``max_free_hours`` of its last drop-off.

    ``came_miles`` is the way from that drop-off's area to the pickup area,
    ``nearest_miles`` the way from the nearest area with a free cab at the trip's start,
    and ``free_cabs`` the number of cabs free at that moment, the trip's own included.
    Ways follow the great circle between area centroids and are 0 within an area.

    ``trips`` holds distinct trips. Those without a cab, a start, a positive duration, or
    two areas listed in ``areas`` are left out.
    """
    known = areas.select("area_id", "centroid_latitude", "centroid_longitude").dropna().dropDuplicates(["area_id"]).toPandas()
    lat, lon = known.centroid_latitude.to_numpy(), known.centroid_longitude.to_numpy()
    miles = haversine_miles(lat[:, None], lon[:, None], lat, lon)
    np.fill_diagonal(miles, 0.0)
    place = F.create_map(*[F.lit(int(v)) for at, area in enumerate(known.area_id) for v in (area, at)]) if len(known) else F.lit(None).cast("map<int,int>")

    used = trips.where(F.col("taxi_id").isNotNull() & F.col(START).isNotNull() & (F.col("trip_seconds") > 0)).select(
        "trip_id", "taxi_id", START, "pickup_community_area", finish_time().alias("finish"),
        *[F.try_element_at(place, F.col(f"{c}_community_area")).alias(c) for c in ("pickup", "dropoff")],
    )
    used = reliable_checkpoint(used.where("pickup is not null and dropoff is not null"))
    free = with_previous(used, "taxi_id", ["finish", "dropoff"]).select(
        "trip_id", START, "pickup_community_area", "pickup",
        F.col("prev.dropoff").alias("area"), micros(F.col("prev.finish")).alias("since"), micros(F.col(START)).alias("until"),
    )
    free = reliable_checkpoint(free.where((F.col("until") - F.col("since")).between(0, int(max_free_hours * 3_600_000_000))))

    # Each span of a free time opens where the time or the span begins, and closes where the time ends.
    span = lambda time: F.floor(F.col(time) / SPAN)
    spans = free.select("area", "pickup", "since", "until", F.explode(F.sequence(span("since"), span("until"))).alias("span"))
    event = lambda kind, area, at: F.struct(F.lit(kind).alias("kind"), F.col(area).alias("area"), at.alias("at"))
    last = F.col("span") == span("until")
    events = F.array(
        event("open", "area", F.greatest("since", F.col("span") * SPAN)),
        F.when(last, event("close", "area", F.col("until"))),
        F.when(last, event("ask", "pickup", F.col("until"))),
    )
    cells = spans.select("span", F.explode(events).alias("e")).where("e is not null").groupBy("span", "e.kind", "e.area", "e.at").agg(F.count(F.lit(1)).alias("cabs"))

    def look_around(cells: pd.DataFrame) -> pd.DataFrame:
        asked, opened, closed = (cells[cells.kind == kind] for kind in ("ask", "open", "close"))
        moments, row = np.unique(asked["at"].to_numpy(np.int64), return_inverse=True)
        cabs = np.zeros((len(moments) + 1, len(miles)), np.int64)
        np.add.at(cabs, (np.searchsorted(moments, opened["at"]), opened["area"]), opened["cabs"])
        np.subtract.at(cabs, (np.searchsorted(moments, closed["at"], "right"), closed["area"]), closed["cabs"])
        cabs = cabs.cumsum(0)
        nearest, pickup = np.zeros(len(asked)), asked["area"].to_numpy()
        for area in np.unique(pickup):
            here = pickup == area
            nearest[here] = np.where(cabs[row[here]] > 0, miles[:, area], np.inf).min(1)
        return pd.DataFrame({"until": moments[row], "pickup": pickup, "nearest_miles": nearest, "free_cabs": cabs.sum(1)[row]})

    around = cells.groupBy("span").applyInPandas(look_around, "until long, pickup int, nearest_miles double, free_cabs long")
    # A row for each pair of listed areas, so small enough to broadcast.
    pairs = [(a, b, way) for a, row in enumerate(miles.tolist()) for b, way in enumerate(row)]
    ways = F.broadcast(trips.sparkSession.createDataFrame(pairs, "area int, pickup int, came_miles double"))
    found = free.join(around, ["until", "pickup"]).join(ways, ["area", "pickup"])
    return found.select("trip_id", START, "pickup_community_area", "came_miles", "nearest_miles", "free_cabs")
