"""Company reports with spelling variants merged under one company key.

Every report first aggregates by the *raw* company text (a partial aggregate
per task, so the hot company costs one counter per task), then maps the few
distinct spellings to their key and re-aggregates. The Python key function
thus runs once per spelling per partition of a small table, never once per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.names import company_key


def normalize_company_names(raw: DataFrame) -> DataFrame:
    """Each distinct raw company text with its key and the number of rows that carry it."""
    return (
        raw.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("trip_rows"))
        .select("company", company_key("company").alias("company_key"), "trip_rows")
    )


def _by_key(partials: DataFrame, extra_keys, sums) -> DataFrame:
    keyed = partials.withColumn("company_key", company_key("company"))
    return keyed.groupBy("company_key", *extra_keys).agg(*sums)


def company_market_share(trips: DataFrame) -> DataFrame:
    """Trips, revenue and share of trips per company key, over distinct trips."""
    named = trips.filter(F.col("company").isNotNull())
    partial = named.groupBy("company").agg(F.count(F.lit(1)).alias("n"), F.sum("trip_total").alias("rev"))
    merged = _by_key(partial, [], [F.sum("n").cast("bigint").alias("trips"), F.sum("rev").alias("revenue")])
    # The total is the sum over companies of that small table: one scan of the trips.
    return merged.withColumn("trip_share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def company_monthly_revenue(trips: DataFrame) -> DataFrame:
    """Trips and sums of fare, tips and trip_total per company key and start month."""
    month = F.date_format("trip_start_timestamp", "yyyy-MM").alias("month")
    partial = (
        trips.filter(F.col("company").isNotNull() & F.col("trip_start_timestamp").isNotNull())
        .groupBy("company", month)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("fare").alias("f"),
            F.sum("tips").alias("t"),
            F.sum("trip_total").alias("tt"),
        )
    )
    return _by_key(
        partial,
        ["month"],
        [
            F.sum("n").cast("bigint").alias("trips"),
            F.sum("f").alias("fare_sum"),
            F.sum("t").alias("tips_sum"),
            F.sum("tt").alias("total_sum"),
        ],
    )


def company_fleet_size_monthly(trips: DataFrame) -> DataFrame:
    """Distinct cabs, trips and trips per cab per company key and month."""
    month = F.date_format("trip_start_timestamp", "yyyy-MM").alias("month")
    per_taxi = (
        trips.filter(F.col("company").isNotNull() & F.col("trip_start_timestamp").isNotNull())
        .groupBy("company", month, "taxi_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("company_key", company_key("company"))
        .groupBy("company_key", "month", "taxi_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_taxi.groupBy("company_key", "month")
        .agg(F.sum("n").cast("bigint").alias("trips"), F.count("taxi_id").alias("taxis"))
        .withColumn("trips_per_taxi", F.when(F.col("taxis") > 0, F.col("trips") / F.col("taxis")))
    )


def top_earning_taxis_per_company(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-earning cabs of each company key (ties by taxi_id).

    The ranking window runs over one row per (company, cab), so a company's
    partition holds its cabs, not its trips. Money is summed as decimals, so equal
    revenues tie whatever the order of the trips.
    """
    per_taxi = (
        trips.filter(F.col("company").isNotNull() & F.col("taxi_id").isNotNull())
        .groupBy("company", "taxi_id")
        .agg(F.sum(F.col("trip_total").try_cast("decimal(20,6)")).alias("rev"), F.count(F.lit(1)).alias("n"))
        .withColumn("company_key", company_key("company"))
        .groupBy("company_key", "taxi_id")
        .agg(
            F.coalesce(F.sum("rev"), F.lit(0)).alias("revenue"),
            F.sum("n").cast("bigint").alias("trips"),
        )
    )
    w = Window.partitionBy("company_key").orderBy(F.col("revenue").desc(), F.col("taxi_id").asc())
    return (
        per_taxi.withColumn("taxi_rank", F.row_number().over(w))
        .filter(F.col("taxi_rank") <= k)
        .select("company_key", "taxi_rank", "taxi_id", F.col("revenue").cast("double").alias("revenue"), "trips")
    )
