"""Profiling: counts, ranges, null counts, histograms and simple anomaly classes.

Every operator is one aggregation. Global aggregates run as a partial
aggregate per task plus one tiny final step, so they scale with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.names import payment_key
from fleetlens.functions.bands import DISTANCE_BANDS, DISTANCE_OTHER, FARE_BANDS, FARE_OTHER, band_label
from fleetlens.operators.ordering import sort_small
from fleetlens.schema import PROFILE_COLUMNS, RAW_COLUMNS


def trip_count(fact: DataFrame) -> DataFrame:
    """One row: the number of fact trips."""
    return fact.agg(F.count(F.lit(1)).alias("trip_count"))


def payment_profiles(trips: DataFrame) -> DataFrame:
    """Distinct (fare, tips, tolls, extras, payment_type) combinations, nulls as values."""
    return trips.select(*PROFILE_COLUMNS).distinct()


def avg_fare_by_payment(profiles: DataFrame) -> DataFrame:
    """Mean fare per payment type over distinct profiles (each profile counts once).

    This is the profile-grain average: a profile shared by many trips still
    counts once. Use ``avg_fare_by_payment_per_trip`` to weight by trips.
    """
    return (
        sort_small(profiles.groupBy("payment_type").agg(F.avg("fare").alias("price")), F.col("payment_type").asc_nulls_first())
    )


def avg_fare_by_payment_per_trip(fact: DataFrame) -> DataFrame:
    """Mean fare and trip count per payment type over fact trips."""
    return sort_small(
        fact.groupBy("payment_type").agg(F.avg("fare").alias("price"), F.count(F.lit(1)).alias("trip_count")),
        F.col("payment_type").asc_nulls_first(),
    )


def trip_stats(fact: DataFrame) -> DataFrame:
    """Min, max and mean of fare, distance (miles) and duration (seconds)."""
    out = []
    for src, name in (("fare", "fare"), ("trip_miles", "distance"), ("trip_seconds", "duration")):
        out += [
            F.min(src).alias(f"min_{name}"),
            F.max(src).alias(f"max_{name}"),
            F.avg(src).alias(f"avg_{name}"),
        ]
    return fact.agg(*out)


def null_profile(fact: DataFrame) -> DataFrame:
    """Missing start, end, fare and distance among fact trips (0 on empty input)."""
    return fact.agg(
        F.count_if(F.col("trip_start_timestamp").isNull()).alias("null_trip_start"),
        F.count_if(F.col("trip_end_timestamp").isNull()).alias("null_trip_end"),
        F.count_if(F.col("fare").isNull()).alias("null_fare"),
        F.count_if(F.col("trip_miles").isNull()).alias("null_distance"),
    )


def _histogram(df: DataFrame, label, name: str) -> DataFrame:
    return sort_small(df.groupBy(label.alias(name)).agg(F.count(F.lit(1)).alias("trip_count")), name)


def fare_histogram(
    df: DataFrame, null_label: str | None = None, bands=FARE_BANDS, other: str = FARE_OTHER
) -> DataFrame:
    """Rows per fare band (pass profiles for the profile grain, fact trips for trips).

    ``bands`` lists (label, lower, lower included, upper, upper included);
    the first match wins and anything else, null included, goes to ``other``.
    """
    return _histogram(df, band_label("fare", bands, other, null_label), "fare_range")


def distance_histogram(
    fact: DataFrame, null_label: str | None = None, bands=DISTANCE_BANDS, other: str = DISTANCE_OTHER
) -> DataFrame:
    """Fact trips per distance band; null miles fall in the top band by default."""
    return _histogram(fact, band_label("trip_miles", bands, other, null_label), "distance_range")


def too_fast(max_seconds: int = 60, min_miles: float = 10):
    """Predicate: shorter than ``max_seconds`` yet longer than ``min_miles`` (strict; null never matches)."""
    return (F.col("trip_seconds") < max_seconds) & (F.col("trip_miles") > min_miles)


def too_slow(min_seconds: int = 3600, max_miles: float = 1):
    """Predicate: longer than ``min_seconds`` yet shorter than ``max_miles`` (strict)."""
    return (F.col("trip_seconds") > min_seconds) & (F.col("trip_miles") < max_miles)


ANOMALY_COLUMNS = (
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "company",
    "fare",
    "payment_type",
)


def too_fast_trips(fact: DataFrame, max_seconds: int = 60, min_miles: float = 10) -> DataFrame:
    """Fact trips that are implausibly fast; the filter pushes into the scan."""
    return fact.filter(too_fast(max_seconds, min_miles)).select(*ANOMALY_COLUMNS)


def too_slow_trips(fact: DataFrame, min_seconds: int = 3600, max_miles: float = 1) -> DataFrame:
    """Fact trips that take over an hour for under a mile."""
    return fact.filter(too_slow(min_seconds, max_miles)).select(*ANOMALY_COLUMNS)


def outlier_share(fact: DataFrame) -> DataFrame:
    """Too-fast and too-slow counts, their sum and share of all fact trips, in one pass."""
    counts = fact.agg(
        F.count_if(too_fast()).alias("too_fast"),
        F.count_if(too_slow()).alias("too_slow"),
        F.count(F.lit(1)).alias("trip_count"),
    )
    return counts.select(
        "too_fast",
        "too_slow",
        (F.col("too_fast") + F.col("too_slow")).alias("outliers"),
        "trip_count",
        F.try_divide(F.col("too_fast") + F.col("too_slow"), F.col("trip_count")).cast("double").alias(
            "outlier_share"
        ),
    )


def company_anomaly_rates(fact: DataFrame) -> DataFrame:
    """Trip count, too-fast and too-slow counts and their share per company text."""
    return fact.groupBy("company").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(too_fast()).alias("too_fast"),
        F.count_if(too_slow()).alias("too_slow"),
    ).withColumn(
        "anomaly_share", (F.col("too_fast") + F.col("too_slow")) / F.col("trip_count")
    )


def column_quality_report(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column, in one job.

    The table is unpivoted to (column, value-as-text) pairs and aggregated
    twice: first by (column, value) to drop repeats on the map side, then by
    column. Distinct counting for all 23 columns thus shares one shuffle
    instead of 23 separate count-distinct aggregations. Doubles are rendered
    after folding -0.0 into 0.0, so the two count as one value.
    """
    def as_text(name):
        c = F.col(name)
        dtype = raw.schema[name].dataType.typeName()
        if dtype in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")

    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), as_text(n).alias("value")) for n in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    report = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    # Every column gets a row, even on an empty table.
    names = raw.sparkSession.createDataFrame([(n,) for n in columns], "column_name string")
    total = raw.agg(F.count(F.lit(1))).scalar()
    return names.join(F.broadcast(report), "column_name", "left").select(  # one row per column
        "column_name",
        F.coalesce(F.col("row_count"), total).cast("bigint").alias("row_count"),
        F.coalesce(F.col("null_count"), total).cast("bigint").alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Share of trips with a tip and mean tip / fare per payment key (case-folded).

    Only trips with a positive fare and a known tip count.
    """
    return (
        trips.filter(F.col("payment_type").isNotNull() & (F.col("fare") > 0) & F.col("tips").isNotNull())
        .groupBy(payment_key("payment_type").alias("payment_key"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(F.when(F.col("tips") > 0, 1.0).otherwise(0.0)).alias("tipped_share"),
            F.avg(F.col("tips") / F.col("fare")).alias("avg_tip_rate"),
        )
    )


def payment_mix_by_area(fact: DataFrame) -> DataFrame:
    """Fact trips per pickup area and payment kind, with each kind's share of the area.

    Payment kinds are case-folded (``payment_key``). Shares come from a
    window over each area's few payment kinds, after aggregation.
    """
    counts = fact.groupBy("pickup_community_area", payment_key("payment_type").alias("payment_key")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    area_total = F.sum("trips").over(Window.partitionBy("pickup_community_area"))
    return counts.withColumn("area_share", F.col("trips") / area_total)
