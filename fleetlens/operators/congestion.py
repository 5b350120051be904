"""Congestion: seconds per mile on busy routes, by hour and by area.

A trip's ratio is trip_seconds / trip_miles. Zero or null miles give no ratio
(``try_divide``), so the reports never fail under ANSI mode, but such trips
still count toward a route's trip total. All operators are grouped
aggregates with a partial step per task, so a hot route does not overload one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.demand import START, hour_of, top_k
from fleetlens.operators.ordering import sort_small

ROUTE = ["pickup_community_area", "dropoff_community_area"]


def sec_per_mile() -> Column:
    """trip_seconds / trip_miles, null for zero or null miles or null seconds."""
    return F.try_divide(F.col("trip_seconds").cast("double"), F.col("trip_miles"))


def route_congestion(
    fact: DataFrame, min_trips: int = 1000, exclude_outside: bool = False
) -> DataFrame:
    """Mean seconds per mile on each directed route between different areas with
    more than ``min_trips`` trips, slowest first.

    ``exclude_outside=True`` leaves out trips to or from area 0 (outside the city).
    """
    df = fact.filter(F.col("pickup_community_area") != F.col("dropoff_community_area"))
    if exclude_outside:
        df = df.filter((F.col("pickup_community_area") != 0) & (F.col("dropoff_community_area") != 0))
    return (
        df.groupBy(*ROUTE)
        .agg(F.avg(sec_per_mile()).alias("avg_duration_per_mile"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > min_trips)
        .drop("_n")
        .transform(sort_small, F.col("avg_duration_per_mile").desc_nulls_last(), *ROUTE)
    )


def top_congested_routes(congestion: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest rows of ``route_congestion``; a null mean ranks last."""
    return top_k(congestion, "avg_duration_per_mile", ROUTE, k)


def slow_routes_from(congestion: DataFrame, origin: int, min_seconds_per_mile: float = 300) -> DataFrame:
    """Busy routes leaving ``origin`` slower than ``min_seconds_per_mile``."""
    return congestion.filter(
        (F.col("pickup_community_area") == origin) & (F.col("avg_duration_per_mile") > min_seconds_per_mile)
    ).transform(sort_small, F.col("avg_duration_per_mile").desc(), *ROUTE)


def route_congestion_peak_offpeak(
    fact: DataFrame, min_trips: int = 1000, peak_hours=range(12, 21)
) -> DataFrame:
    """Seconds per mile on busy routes in peak hours against other hours, and their ratio."""
    hour = hour_of()
    ratio = sec_per_mile()
    peak = hour.isin(list(peak_hours))
    return (
        fact.filter(F.col("pickup_community_area") != F.col("dropoff_community_area"))
        .groupBy(*ROUTE)
        .agg(
            F.avg(F.when(peak, ratio)).alias("peak_sec_per_mile"),
            F.avg(F.when(~peak, ratio)).alias("offpeak_sec_per_mile"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") > min_trips)
        .drop("_n")
        .withColumn("peak_ratio", F.try_divide(F.col("peak_sec_per_mile"), F.col("offpeak_sec_per_mile")))
    )


def route_duration_percentiles(fact: DataFrame, min_trips: int = 1000, percentiles=(0.5, 0.9)) -> DataFrame:
    """Nearest-rank percentiles of trip seconds on each route with more than ``min_trips`` trips.

    ``percentile_disc`` keeps a value-to-count map per route and merges maps
    across tasks; trip seconds are integers, so a map holds at most one entry
    per distinct duration however many trips a hot route carries.
    """
    aggs = [F.count(F.lit(1)).alias("trips")]
    for p in percentiles:
        name = f"p{int(round(p * 100))}_seconds"
        aggs.append(F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY trip_seconds)").cast("int").alias(name))
    return fact.groupBy(*ROUTE).agg(*aggs).filter(F.col("trips") > min_trips)


def area_congestion_index(fact: DataFrame) -> DataFrame:
    """Per (pickup area, hour): mean seconds per mile and its ratio to the area's all-day mean.

    The all-day mean is rebuilt from the per-hour sums and counts, so the trips
    are aggregated once.
    """
    ratio = F.when(F.col(START).isNotNull() & (F.col("trip_miles") > 0), sec_per_mile())
    cells = (
        fact.select("pickup_community_area", hour_of().alias("hour_of_day"), ratio.alias("r"))
        .filter(F.col("r").isNotNull())
        .groupBy("pickup_community_area", "hour_of_day")
        .agg(F.sum("r").alias("s"), F.count("r").alias("n"))
    )
    area = cells.groupBy("pickup_community_area").agg((F.sum("s") / F.sum("n")).alias("area_mean"))
    return cells.join(area, "pickup_community_area").select(
        "pickup_community_area",
        "hour_of_day",
        (F.col("s") / F.col("n")).alias("avg_duration_per_mile"),
        ((F.col("s") / F.col("n")) / F.col("area_mean")).alias("congestion_index"),
    )


def heavy_route_speed_by_hour(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Mean miles per hour per start hour on each heavy route.

    Heavy routes are directed pairs of different areas carrying at least
    ``share`` of all fact trips, a threshold that keeps the same meaning at
    any data size. Only trips with positive miles and seconds and a known
    start count toward the speed. The route table is a grouped count (one
    counter per route per task before the shuffle); joining it back is a
    join against at most 1 / ``share`` routes.
    """
    total = fact.agg(F.count(F.lit(1))).scalar()
    routes = (
        fact.filter(F.col("pickup_community_area") != F.col("dropoff_community_area"))
        .groupBy(*ROUTE)
        .agg(F.count(F.lit(1)).alias("route_trips"))
        .filter(F.col("route_trips") >= share * total)
    )
    moving = fact.filter((F.col("trip_miles") > 0) & (F.col("trip_seconds") > 0) & F.col(START).isNotNull())
    speeds = moving.groupBy(*ROUTE, hour_of().alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("trip_miles") / (F.col("trip_seconds") / 3600.0)).alias("avg_mph"),
    )
    return speeds.join(routes, ROUTE).select(*ROUTE, "hour_of_day", "trips", "avg_mph", "route_trips")
