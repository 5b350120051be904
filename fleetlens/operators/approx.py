"""Approximate reports: sketches instead of exact distinct counts and sorts.

Each uses a mergeable sketch that Spark aggregates partially per task
(HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles), so memory per group is fixed by the
requested accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.demand import START, hour_of

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_taxis_daily(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct cabs per start date (repeats do not change the estimate)."""
    return (
        trips.filter(F.col(START).isNotNull())
        .groupBy(F.to_date(START).alias("trip_date"))
        .agg(F.approx_count_distinct("taxi_id", rsd).cast("double").alias("approx_taxis"))
    )


def _quantiles(col: str, qs, names, cast: str):
    p = F.percentile_approx(col, list(qs), QUANTILE_ACCURACY)
    return [p[i].cast(cast).alias(n) for i, n in enumerate(names)]


def approx_fare_quantiles(fact: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate fare quantiles and exact trip count per payment type."""
    names = [f"p{int(round(q * 100))}_fare" for q in qs]
    return (
        fact.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.percentile_approx("fare", list(qs), QUANTILE_ACCURACY).alias("_p"))
        .select("payment_type", "trips", *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])
    )


def approx_duration_quantiles_by_hour(fact: DataFrame, qs=(0.5, 0.9)) -> DataFrame:
    """Approximate median and 90th percentile trip seconds per start hour."""
    names = [f"p{int(round(q * 100))}_seconds" for q in qs]
    return (
        fact.groupBy(hour_of().alias("hour_of_day"))
        .agg(
            F.count("trip_seconds").alias("trips"),
            F.percentile_approx("trip_seconds", list(qs), QUANTILE_ACCURACY).alias("_p"),
        )
        .select("hour_of_day", "trips", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )


def approx_heavy_routes(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes between different areas carrying at least ``share`` of all trips.

    One scan feeds a grouped count whose partial aggregate keeps one counter
    per route per task; routes are pairs of community areas, so the counter
    table is bounded by the area count squared whatever the trip volume. The
    estimate is therefore exact, well inside any error budget. The total is
    the sum over all pairs (same-area ones included) of that small table, so
    the trips are read once.
    """
    pairs = fact.groupBy("pickup_community_area", "dropoff_community_area").agg(
        F.count(F.lit(1)).cast("double").alias("est_trips")
    )
    total = F.sum("est_trips").over(Window.partitionBy())
    return (
        pairs.withColumn("_total", total)
        .filter((F.col("pickup_community_area") != F.col("dropoff_community_area")) & (F.col("est_trips") >= share * F.col("_total")))
        .drop("_total")
    )
