"""Demand over time and place: daily series, hourly and weekly profiles, area
rankings, hotspots and fleet-size labels.

All counting operators are a grouped count with a partial aggregate per task,
so a hot area or hour (a third of all trips, say) collapses to one counter per
task before the shuffle. Rankings use ``orderBy().limit()``, which Spark runs
as a per-task top-k plus a final merge, never a full sort. Day-level series
(one row per date) are the only frames a window orders as a whole, and they
are bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.ordering import sort_small

START = "trip_start_timestamp"
END = "trip_end_timestamp"


def ntz(text: str) -> Column:
    """A wall-clock timestamp literal, independent of any time zone."""
    return F.lit(text).cast("timestamp_ntz")


def _count(name: str = "trip_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def top_k(df: DataFrame, metric: str, keys, k: int = 10, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; ties broken by ``keys`` ascending, nulls first."""
    order = [F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def hour_of(col: str = START) -> Column:
    return F.hour(col).cast("int")


def daily_trips(fact: DataFrame, start: str = "2024-01-01", end: str = "2024-04-12") -> DataFrame:
    """Fact trips per start date in ``[start, end)``; dates without trips are absent.

    The range filter is on the typed timestamp column, so it prunes Parquet
    row groups (and month partitions, when the fact is stored that way).
    """
    return (
        fact.filter((F.col(START) >= ntz(start)) & (F.col(START) < ntz(end)))
        .groupBy(F.to_date(START).alias("trip_date"))
        .agg(_count("num_trips"))
        .transform(sort_small, "trip_date")
    )


def daily_moving_average(daily: DataFrame, before: int = 3, after: int = 3, value: str = "num_trips") -> DataFrame:
    """Centred moving mean over rows (not calendar days): a missing date is skipped.

    The frame shrinks at both ends. The input has one row per date, so the
    single ordered window is bounded by the calendar.
    """
    w = Window.orderBy("trip_date").rowsBetween(-before, after)
    return daily.select("trip_date", F.avg(value).over(w).alias("avg_num_trips")).transform(sort_small, "trip_date")


def demand_spike_days(
    fact: DataFrame, start: str = "2024-01-01", end: str = "2025-01-01", threshold: float = 1.2
) -> DataFrame:
    """Dates whose trip count exceeds ``threshold`` times the centred 7-row mean."""
    daily = daily_trips(fact, start, end)
    w = Window.orderBy("trip_date").rowsBetween(-3, 3)
    return (
        daily.withColumn("avg_num_trips", F.avg("num_trips").over(w))
        .filter(F.col("num_trips") > threshold * F.col("avg_num_trips"))
        .withColumn("ratio", F.col("num_trips") / F.col("avg_num_trips"))
        .transform(sort_small, "trip_date")
    )


def trips_by_hour(fact: DataFrame) -> DataFrame:
    """Fact trips per start hour 0-23, null hour as its own row, in hour order."""
    return fact.groupBy(hour_of().alias("trip_hour")).agg(_count()).transform(sort_small, F.col("trip_hour").asc_nulls_first())


def trips_by_weekday(fact: DataFrame) -> DataFrame:
    """Fact trips per weekday, 1 = Sunday to 7 = Saturday, null first."""
    return (
        fact.groupBy(F.dayofweek(START).cast("int").alias("day_of_week"))
        .agg(_count())
        .transform(sort_small, F.col("day_of_week").asc_nulls_first())
    )


def weekday_hour_demand(fact: DataFrame) -> DataFrame:
    """Trips per (weekday, hour) and the mean per active date of that weekday."""
    per_day = fact.groupBy(
        F.to_date(START).alias("d"), F.dayofweek(START).cast("int").alias("day_of_week"), hour_of().alias("trip_hour")
    ).agg(_count("n"))
    days = per_day.filter(F.col("d").isNotNull()).groupBy("day_of_week").agg(F.countDistinct("d").alias("days"))
    cells = per_day.groupBy("day_of_week", "trip_hour").agg(F.sum("n").cast("bigint").alias("trip_count"))
    return cells.join(days, "day_of_week", "left").select(
        "day_of_week", "trip_hour", "trip_count", (F.col("trip_count") / F.col("days")).alias("avg_per_day")
    )


def area_counts(fact: DataFrame, area_col: str, name: str = "trip_count") -> DataFrame:
    return fact.groupBy(area_col).agg(_count(name))


def top_pickup_areas(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup areas; ties by area ascending."""
    return top_k(area_counts(fact, "pickup_community_area"), "trip_count", ["pickup_community_area"], k)


def top_dropoff_areas(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest drop-off areas; ties by area ascending."""
    return top_k(area_counts(fact, "dropoff_community_area"), "trip_count", ["dropoff_community_area"], k)


def peak_hours(by_hour: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest rows of ``trips_by_hour``; ties by hour, null first."""
    return top_k(by_hour, "trip_count", ["trip_hour"], k)


def duration_by_hour(fact: DataFrame) -> DataFrame:
    """Mean trip seconds (and minutes) per start hour, longest first."""
    return (
        fact.groupBy(hour_of().alias("hour_of_day"))
        .agg(F.avg("trip_seconds").alias("avg_duration_seconds"))
        .withColumn("avg_duration_minutes", F.col("avg_duration_seconds") / 60)
        .transform(sort_small, F.col("avg_duration_seconds").desc_nulls_last(), F.col("hour_of_day").asc_nulls_first())
    )


def peak_hotspots(fact: DataFrame, hours=range(12, 21), k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup area, hour) cells within the given hours."""
    cells = (
        fact.filter(hour_of().isin(list(hours)))
        .groupBy("pickup_community_area", hour_of().alias("hour_of_day"))
        .agg(_count("total_trips"))
    )
    return top_k(cells, "total_trips", ["pickup_community_area", "hour_of_day"], k)


def demand_by_area_hour(fact: DataFrame) -> DataFrame:
    """Trips per observed (start hour, pickup area) cell; empty cells are absent."""
    return fact.groupBy(hour_of().alias("hour_of_day"), "pickup_community_area").agg(_count("total_trips"))


def label_fleet(cells: DataFrame, upper: float = 1.0, lower: float = 0.8) -> DataFrame:
    """Label cells against the mean cell demand m: above ``upper*m`` increase,
    below ``lower*m`` decrease, otherwise maintain (both ends included).

    The mean is a scalar subquery over the (small) cell table.
    """
    m = cells.agg(F.avg("total_trips")).scalar()
    label = (
        F.when(F.col("total_trips") > upper * m, F.lit("Increase fleet"))
        .when(F.col("total_trips") < lower * m, F.lit("Decrease fleet"))
        .otherwise(F.lit("Maintain fleet"))
    )
    return cells.withColumn("fleet_recommendation", label)


def fleet_recommendation(demand: DataFrame, upper: float = 1.0, lower: float = 0.8) -> DataFrame:
    """Fleet label per observed (area, hour) cell, busiest first."""
    return (
        label_fleet(demand, upper, lower)
        .select("pickup_community_area", "hour_of_day", "total_trips", "fleet_recommendation")
        .transform(sort_small, F.col("total_trips").desc(), "pickup_community_area", F.col("hour_of_day").asc_nulls_first())
    )


def fleet_recommendation_by_weekday(fact: DataFrame, upper: float = 1.0, lower: float = 0.8) -> DataFrame:
    """Fleet label per observed (area, weekday, hour) cell; null starts left out."""
    cells = (
        fact.filter(F.col(START).isNotNull())
        .groupBy("pickup_community_area", F.dayofweek(START).cast("int").alias("day_of_week"), hour_of().alias("hour_of_day"))
        .agg(_count("total_trips"))
    )
    return label_fleet(cells, upper, lower).select(
        "pickup_community_area", "day_of_week", "hour_of_day", "total_trips", "fleet_recommendation"
    )


def area_net_flow_by_hour(fact: DataFrame) -> DataFrame:
    """Arrivals minus departures per (area, hour of day).

    Departures and arrivals are counted in one pass: each trip emits its
    pickup side and its drop-off side, and one grouped sum adds them up.
    """
    sides = fact.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("pickup_community_area").alias("community_area"),
                    hour_of(START).alias("hour_of_day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("dropoff_community_area").alias("community_area"),
                    hour_of(END).alias("hour_of_day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("s")
    ).select("s.*").filter(F.col("hour_of_day").isNotNull())
    return (
        sides.groupBy("community_area", "hour_of_day")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def speed_by_hour(fact: DataFrame) -> DataFrame:
    """Mean miles per hour per start hour, over trips with positive miles and seconds."""
    return (
        fact.filter((F.col("trip_miles") > 0) & (F.col("trip_seconds") > 0) & F.col(START).isNotNull())
        .groupBy(hour_of().alias("hour_of_day"))
        .agg(_count(), F.avg(F.col("trip_miles") / (F.col("trip_seconds") / 3600.0)).alias("avg_mph"))
        .transform(sort_small, "hour_of_day")
    )


def share_of_total(counts: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name`` = ``col`` / its sum over all rows of an aggregated table.

    The total comes from the groups themselves, so the trips are scanned once.
    The window spans the whole grouped table, which callers keep small
    (areas, area pairs, companies).
    """
    return counts.withColumn(name, F.col(col) / F.sum(col).over(Window.partitionBy()))


def od_matrix(fact: DataFrame) -> DataFrame:
    """Trips per directed (pickup, drop-off) pair and share of all fact trips (one scan)."""
    pairs = fact.groupBy("pickup_community_area", "dropoff_community_area").agg(_count("trips"))
    return share_of_total(pairs, "trips", "trip_share")


def top_routes_by_volume(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed routes between different areas with the most trips."""
    routes = (
        fact.filter(F.col("pickup_community_area") != F.col("dropoff_community_area"))
        .groupBy("pickup_community_area", "dropoff_community_area")
        .agg(_count("trips"))
    )
    return top_k(routes, "trips", ["pickup_community_area", "dropoff_community_area"], k)


def named_pickup_areas(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Every community area with its name, side, pickups and share of all fact trips."""
    # Every fact trip is in some pickup group (outside the city included), so
    # the groups' sum is the total and the trips are scanned once.
    counts = share_of_total(area_counts(fact, "pickup_community_area"), "trip_count", "pickup_share")
    return (
        areas.select("area_id", "area_name", "side")
        .join(counts, areas["area_id"] == counts["pickup_community_area"], "left")
        .select(
            "area_id",
            "area_name",
            "side",
            F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
            F.coalesce(F.col("pickup_share"), F.lit(0.0)).alias("pickup_share"),
        )
        .transform(sort_small, "area_id")
    )


def airport_trips_by_hour(fact: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips from, to and touching airport areas per start hour.

    The airport ids come from the area table. It is a small file, so Spark's
    planner broadcasts it (its size statistics are under the broadcast
    threshold) and each trip is tagged by two hash lookups with no shuffle of
    the trips; a large table would be joined by shuffle instead.
    """
    airports = areas.filter(F.col("is_airport")).select(F.col("area_id").cast("int").alias("a")).distinct()
    from_ap = airports.withColumnRenamed("a", "pickup_community_area").withColumn("from_ap", F.lit(1))
    to_ap = airports.withColumnRenamed("a", "dropoff_community_area").withColumn("to_ap", F.lit(1))
    tagged = fact.join(from_ap, "pickup_community_area", "left").join(to_ap, "dropoff_community_area", "left")
    return (
        tagged.groupBy(hour_of().alias("hour_of_day"))
        .agg(
            _count("all_trips"),
            F.count("from_ap").alias("from_airport"),
            F.count("to_ap").alias("to_airport"),
            F.count_if(F.col("from_ap").isNotNull() | F.col("to_ap").isNotNull()).alias("_touch"),
        )
        .withColumn("airport_share", F.col("_touch") / F.col("all_trips"))
        .drop("_touch")
        .transform(sort_small, F.col("hour_of_day").asc_nulls_first())
    )


def holiday_demand_uplift(fact: DataFrame, holidays: DataFrame, year: int = 2024) -> DataFrame:
    """Trips on each holiday against the mean of ordinary days with the same weekday.

    Days without trips count as 0: the per-weekday mean divides the trip sum
    by the number of calendar days of that weekday, so no calendar needs to be
    joined to the trips.
    """
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    daily = (
        fact.filter(F.col(START).isNotNull())
        .groupBy(F.to_date(START).alias("trip_date"))
        .agg(_count("num_trips"))
        .filter((F.col("trip_date") >= F.lit(lo)) & (F.col("trip_date") < F.lit(hi)))
    )
    spark = fact.sparkSession
    calendar = spark.range(0, (hi - lo).days).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("trip_date"))
    hol_dates = holidays.select(F.col("holiday_date").alias("trip_date")).distinct()
    ordinary = calendar.join(hol_dates, "trip_date", "left_anti").join(daily, "trip_date", "left")
    baseline = ordinary.groupBy(F.dayofweek("trip_date").alias("dow")).agg(
        F.avg(F.coalesce(F.col("num_trips"), F.lit(0))).alias("baseline")
    )
    return (
        holidays.withColumn("dow", F.dayofweek("holiday_date"))
        .join(daily, holidays["holiday_date"] == daily["trip_date"], "left")
        .join(baseline, "dow", "left")
        .select(
            "holiday_date",
            "holiday_name",
            "long_weekend",
            F.coalesce(F.col("num_trips"), F.lit(0)).cast("bigint").alias("num_trips"),
            "baseline",
            F.when(F.col("baseline") != 0, F.coalesce(F.col("num_trips"), F.lit(0)) / F.col("baseline")).alias("uplift"),
        )
        .transform(sort_small, "holiday_date")
    )


def area_hour_demand_anomalies(
    fact: DataFrame, year: int = 2024, areas=range(1, 78), z: float = 3.0
) -> DataFrame:
    """(area, date, hour) cells whose pickups exceed the area-hour mean by more than ``z`` std.

    Mean and population standard deviation run over every date of the year,
    days without trips counting 0. They come from the sum and the sum of
    squares of the observed counts, so the zero cells never need to be built.
    """
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    n_days = float((hi - lo).days)
    cells = (
        fact.filter(
            F.col("pickup_community_area").isin(list(areas))
            & (F.col(START) >= ntz(f"{year}-01-01"))
            & (F.col(START) < ntz(f"{year + 1}-01-01"))
        )
        .groupBy("pickup_community_area", F.to_date(START).alias("trip_date"), hour_of().alias("hour_of_day"))
        .agg(_count("trips"))
    )
    stats = cells.groupBy("pickup_community_area", "hour_of_day").agg(
        (F.sum("trips") / n_days).alias("mean_trips"),
        (F.sum(F.col("trips") * F.col("trips")) / n_days).alias("_m2"),
    ).withColumn("std_trips", F.sqrt(F.greatest(F.col("_m2") - F.col("mean_trips") ** 2, F.lit(0.0)))).drop("_m2")
    return (
        cells.join(stats, ["pickup_community_area", "hour_of_day"])
        .filter(F.col("std_trips") > 0)
        .withColumn("z_score", (F.col("trips") - F.col("mean_trips")) / F.col("std_trips"))
        .filter(F.col("z_score") > z)
        .select("pickup_community_area", "trip_date", "hour_of_day", "trips", "mean_trips", "std_trips", "z_score")
    )


def tract_demand_by_hour(trips: DataFrame) -> DataFrame:
    """Pickups per (census tract, start hour) over trips with a published tract."""
    return (
        trips.filter(F.col("pickup_census_tract").isNotNull() & F.col(START).isNotNull())
        .groupBy("pickup_census_tract", hour_of().alias("hour_of_day"))
        .agg(_count("trips"))
    )


def grid_cell_demand(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pickups per grid cell of pickup coordinates and start hour (floor, so negatives round down)."""
    return (
        trips.filter(
            F.col("pickup_centroid_latitude").isNotNull()
            & F.col("pickup_centroid_longitude").isNotNull()
            & F.col(START).isNotNull()
        )
        .groupBy(
            F.floor(F.col("pickup_centroid_latitude") * cells_per_degree).cast("bigint").alias("cell_lat"),
            F.floor(F.col("pickup_centroid_longitude") * cells_per_degree).cast("bigint").alias("cell_lon"),
            hour_of().alias("hour_of_day"),
        )
        .agg(_count("trips"))
    )


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips and sums of fare, tips and trip_total per start date (null sums when all null)."""
    return (
        trips.filter(F.col(START).isNotNull())
        .groupBy(F.to_date(START).alias("trip_date"))
        .agg(_count("trips"), F.sum("fare").alias("fare_sum"), F.sum("tips").alias("tips_sum"), F.sum("trip_total").alias("total_sum"))
        .transform(sort_small, "trip_date")
    )


def weekly_demand_trend(fact: DataFrame) -> DataFrame:
    """Fact trips and fares per week (weeks start on Monday) with week-over-week growth.

    Trips with an unknown start are left out. ``trip_growth`` is this week's
    trips over the previous listed week's, minus one (null for the first
    week). The series has one row per week, so its ordered window is bounded
    by the calendar.
    """
    weekly = (
        fact.filter(F.col(START).isNotNull())
        .groupBy(F.to_date(F.date_trunc("week", START)).alias("week_start"))
        .agg(_count("trips"), F.sum("fare").alias("fare_sum"))
    )
    previous = F.lag("trips").over(Window.orderBy("week_start"))
    return weekly.withColumn("trip_growth", F.col("trips") / previous - 1).transform(sort_small, "week_start")
