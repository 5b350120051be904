"""Fleet rebalancing: where to send empty cabs each hour, at least travel cost.

An area that receives more trips than it sends in an hour accumulates idle
cabs (surplus); one that sends more than it receives runs short (deficit).
Spark counts both sides over all trips and averages them per weekday and
hour, so the plan describes a typical week. For each (weekday, hour) the
surplus cabs are matched to the deficits by a minimum-cost transportation
plan over straight-line distances between area centroids.

The matching runs per (weekday, hour) group with ``applyInPandas``; a group
holds one row per area (at most the number of community areas), so no group
ever sees trips, only their per-area totals. The solver is successive
shortest augmenting paths on the dense bipartite cost matrix, which is
exact for this problem.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.demand import END, START, hour_of

EARTH_RADIUS_MILES = 3958.8

PLAN_SCHEMA = (
    "day_of_week int, hour_of_day int, from_area int, to_area int, "
    "cabs double, distance_miles double, move_miles double"
)


def haversine_miles(lat1, lon1, lat2, lon2):
    """Great-circle distance in miles (numpy, element-wise)."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp, dl = p2 - p1, np.radians(lon2 - lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))


def min_cost_transport(supply, demand, cost, eps: float = 1e-9):
    """Exact minimum-cost shipment of min(sum supply, sum demand) units.

    Successive shortest augmenting paths from a virtual source (feeding the
    supplies) to a virtual sink (fed by the demands) in the residual graph;
    shortest paths come from a vectorised Bellman-Ford, which allows the
    negative costs of undoing a shipment. Returns the flow matrix.
    """
    s_left = np.asarray(supply, dtype=float).copy()
    d_left = np.asarray(demand, dtype=float).copy()
    cost = np.asarray(cost, dtype=float)
    m, n = cost.shape
    flow = np.zeros((m, n))
    target = min(s_left.sum(), d_left.sum())
    while target > eps:
        ds = np.where(s_left > eps, 0.0, np.inf)
        pred_s = np.full(m, -1)  # -1: reached straight from the source
        dd = np.full(n, np.inf)
        pred_d = np.full(n, -1)
        for _ in range(m + n + 1):
            via = ds[:, None] + cost  # supply i -> demand j
            best_i = np.argmin(via, axis=0)
            new_dd = via[best_i, np.arange(n)]
            back = np.where(flow > eps, dd[None, :] - cost, np.inf)  # demand j -> supply i (undo)
            best_j = np.argmin(back, axis=1)
            new_ds = back[np.arange(m), best_j]
            upd_d = new_dd < dd - 1e-12
            upd_s = new_ds < ds - 1e-12
            if not upd_d.any() and not upd_s.any():
                break
            dd[upd_d], pred_d[upd_d] = new_dd[upd_d], best_i[upd_d]
            ds[upd_s], pred_s[upd_s] = new_ds[upd_s], best_j[upd_s]
        open_d = np.where((d_left > eps) & np.isfinite(dd))[0]
        if open_d.size == 0:
            break
        end = int(open_d[np.argmin(dd[open_d])])
        forward, backward = [], []
        j = end
        amount = min(d_left[end], target)
        while True:
            i = int(pred_d[j])
            forward.append((i, j))
            if pred_s[i] < 0:
                amount = min(amount, s_left[i])
                start = i
                break
            j = int(pred_s[i])
            backward.append((i, j))
            amount = min(amount, flow[i, j])
        for i, j in forward:
            flow[i, j] += amount
        for i, j in backward:
            flow[i, j] -= amount
        s_left[start] -= amount
        d_left[end] -= amount
        target -= amount
    return flow


def _plan_group(pdf: pd.DataFrame) -> pd.DataFrame:
    surplus = pdf[pdf.net > 0]
    deficit = pdf[pdf.net < 0]
    if surplus.empty or deficit.empty:
        return pd.DataFrame(columns=PLAN_SCHEMA_COLUMNS)
    cost = haversine_miles(
        surplus.lat.to_numpy()[:, None], surplus.lon.to_numpy()[:, None],
        deficit.lat.to_numpy()[None, :], deficit.lon.to_numpy()[None, :],
    )
    flow = min_cost_transport(surplus.net.to_numpy(), -deficit.net.to_numpy(), cost)
    ii, jj = np.nonzero(flow > 1e-9)
    return pd.DataFrame(
        {
            "day_of_week": int(pdf.day_of_week.iloc[0]),
            "hour_of_day": int(pdf.hour_of_day.iloc[0]),
            "from_area": surplus.area.to_numpy()[ii].astype(int),
            "to_area": deficit.area.to_numpy()[jj].astype(int),
            "cabs": flow[ii, jj],
            "distance_miles": cost[ii, jj],
            "move_miles": flow[ii, jj] * cost[ii, jj],
        }
    )


PLAN_SCHEMA_COLUMNS = [c.split()[0] for c in PLAN_SCHEMA.split(", ")]


def area_hour_balance(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean net inflow of cabs per (weekday, hour, area) per calendar day, with centroids.

    Departures count at the pickup area and start hour, arrivals at the
    drop-off area and end hour; trips outside the city or with an unknown
    time are left out of that side. Means divide by the number of dates of
    that weekday in the data.
    """
    sides = fact.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_community_area").alias("area"), F.col(START).alias("t"), F.lit(-1).alias("d")),
                F.struct(F.col("dropoff_community_area").alias("area"), F.col(END).alias("t"), F.lit(1).alias("d")),
            )
        ).alias("s")
    ).select("s.*").filter(F.col("t").isNotNull() & (F.col("area") > 0))
    days = (
        fact.filter(F.col(START).isNotNull())
        .select(F.to_date(START).alias("date"))
        .distinct()
        .groupBy(F.dayofweek("date").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    net = sides.groupBy(
        F.dayofweek("t").alias("day_of_week"), hour_of("t").alias("hour_of_day"), "area"
    ).agg(F.sum("d").alias("net"))
    centroids = areas.select(
        F.col("area_id").alias("area"), F.col("centroid_latitude").alias("lat"), F.col("centroid_longitude").alias("lon")
    )
    return (
        net.join(F.broadcast(days), "day_of_week")  # one row per weekday
        .join(centroids, "area")
        .select("day_of_week", "hour_of_day", "area", (F.col("net") / F.col("days")).alias("net"), "lat", "lon")
    )


def fleet_rebalancing_plan(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Empty-cab moves per (weekday, hour): cabs from surplus to deficit areas at least total distance."""
    balance = area_hour_balance(fact, areas)
    return balance.groupBy("day_of_week", "hour_of_day").applyInPandas(_plan_group, PLAN_SCHEMA)


def _ship_with_job() -> None:
    """Pickle this module's task-side functions by value.

    Tasks then run them without the package installed on the executors.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_job()
