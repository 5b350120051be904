"""The trip reports, each a function of (spark, folder of tables) -> DataFrame.

Each report states its input grain: *fact trips* are export rows (repeats
kept) that resolve both warehouse keys; *distinct trips* are one row per
trip_id. Thresholds are the library defaults unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import approx, cleaning, companies, congestion, demand, fleet, profiling, quality
from fleetlens.operators.cleaning import format_timestamps, parse_timestamps
from fleetlens.plans.context import facts, raw_trips, storage_root, trips
from fleetlens.schema import RAW_COLUMNS
from fleetlens.sources.tables import read_table

# Fact-trip profiling -------------------------------------------------------


def trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact trips."""
    return profiling.trip_count(facts(spark, root))


def avg_fare_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per payment type over distinct payment profiles (profile grain)."""
    return profiling.avg_fare_by_payment(profiling.payment_profiles(raw_trips(spark, root)))


def payment_mix_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup area and payment kind, with each kind's share of the area."""
    return profiling.payment_mix_by_area(facts(spark, root))


def avg_fare_by_payment_per_trip(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per payment type weighted by fact trips."""
    return profiling.avg_fare_by_payment_per_trip(facts(spark, root))


def trip_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and mean of fare, distance and duration over fact trips."""
    return profiling.trip_stats(facts(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing start, end, fare and distance among fact trips."""
    return profiling.null_profile(facts(spark, root))


def fare_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payment profiles per fare band (profile grain)."""
    return profiling.fare_histogram(profiling.payment_profiles(raw_trips(spark, root)))


def fare_histogram_per_trip(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per fare band."""
    return profiling.fare_histogram(facts(spark, root))


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per distance band."""
    return profiling.distance_histogram(facts(spark, root))


def too_fast_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips under a minute yet over ten miles."""
    return profiling.too_fast_trips(facts(spark, root))


def too_slow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips over an hour yet under a mile."""
    return profiling.too_slow_trips(facts(spark, root))


def outlier_share(spark: SparkSession, root: str) -> DataFrame:
    """Too-fast and too-slow counts and their share of fact trips."""
    return profiling.outlier_share(facts(spark, root))


def company_anomaly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Too-fast and too-slow trips per company text."""
    return profiling.company_anomaly_rates(facts(spark, root))


def column_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and distinct values of every raw column."""
    return profiling.column_quality_report(raw_trips(spark, root))


# Demand ----------------------------------------------------------------------


def daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per date from 2024-01-01 up to 2024-04-12."""
    return demand.daily_trips(facts(spark, root))


def daily_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Centred seven-row moving mean of daily_trips."""
    return demand.daily_moving_average(demand.daily_trips(facts(spark, root)))


def demand_spike_days(spark: SparkSession, root: str) -> DataFrame:
    """2024 dates with trips above 1.2 times the centred moving mean."""
    return demand.demand_spike_days(facts(spark, root))


def weekly_demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips and fares per week with week-over-week growth."""
    return demand.weekly_demand_trend(facts(spark, root))


def trips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per start hour."""
    return demand.trips_by_hour(facts(spark, root))


def trips_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per weekday (1 = Sunday)."""
    return demand.trips_by_weekday(facts(spark, root))


def weekday_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand profile: trips per weekday and hour, and per active day."""
    return demand.weekday_hour_demand(facts(spark, root))


def top_pickup_areas(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest pickup areas."""
    return demand.top_pickup_areas(facts(spark, root))


def top_dropoff_areas(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest drop-off areas."""
    return demand.top_dropoff_areas(facts(spark, root))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest start hours."""
    return demand.peak_hours(demand.trips_by_hour(facts(spark, root)))


def duration_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean duration per start hour, longest first."""
    return demand.duration_by_hour(facts(spark, root))


def peak_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest (pickup area, hour) cells in hours 12-20."""
    return demand.peak_hotspots(facts(spark, root))


def demand_by_area_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips per observed (start hour, pickup area) cell."""
    return demand.demand_by_area_hour(facts(spark, root))


def fleet_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Increase / maintain / decrease label per (area, hour) cell."""
    return demand.fleet_recommendation(demand.demand_by_area_hour(facts(spark, root)))


def fleet_recommendation_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Fleet label per (area, weekday, hour) cell."""
    return demand.fleet_recommendation_by_weekday(facts(spark, root))


def area_net_flow_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals minus departures per area and hour."""
    return demand.area_net_flow_by_hour(facts(spark, root))


def holiday_demand_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Holiday trips against ordinary days of the same weekday."""
    return demand.holiday_demand_uplift(facts(spark, root), read_table(spark, root, "holidays"))


def named_pickup_areas(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per named community area."""
    return demand.named_pickup_areas(facts(spark, root), read_table(spark, root, "community_areas"))


def airport_trips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Airport pickups and drop-offs per start hour."""
    return demand.airport_trips_by_hour(facts(spark, root), read_table(spark, root, "community_areas"))


def speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean miles per hour per start hour."""
    return demand.speed_by_hour(facts(spark, root))


def od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips per directed area pair with share."""
    return demand.od_matrix(facts(spark, root))


def top_routes_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest directed routes between different areas."""
    return demand.top_routes_by_volume(facts(spark, root))


def area_hour_demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Area-date-hour cells more than three std above their usual level."""
    return demand.area_hour_demand_anomalies(facts(spark, root))


def tract_demand_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per census tract and hour (distinct trips)."""
    return demand.tract_demand_by_hour(trips(spark, root, ["pickup_census_tract", "trip_start_timestamp"]))


def grid_cell_demand(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per 0.01-degree grid cell and hour (distinct trips)."""
    return demand.grid_cell_demand(
        trips(spark, root, ["pickup_centroid_latitude", "pickup_centroid_longitude", "trip_start_timestamp"])
    )


# Congestion --------------------------------------------------------------------


def route_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Mean seconds per mile on routes with more than 1000 trips."""
    return congestion.route_congestion(facts(spark, root))


def top_congested_routes(spark: SparkSession, root: str) -> DataFrame:
    """Ten slowest busy routes."""
    return congestion.top_congested_routes(congestion.route_congestion(facts(spark, root)))


def slow_routes_from_origin(spark: SparkSession, root: str, origin: int = 76) -> DataFrame:
    """Busy routes from the airport area 76 slower than five minutes per mile."""
    return congestion.slow_routes_from(congestion.route_congestion(facts(spark, root)), origin)


def route_congestion_peak_offpeak(spark: SparkSession, root: str) -> DataFrame:
    """Peak against off-peak seconds per mile on busy routes."""
    return congestion.route_congestion_peak_offpeak(facts(spark, root))


def route_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile trip seconds on busy routes."""
    return congestion.route_duration_percentiles(facts(spark, root))


def heavy_route_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per start hour on routes carrying at least one percent of fact trips."""
    return congestion.heavy_route_speed_by_hour(facts(spark, root))


def area_congestion_index(spark: SparkSession, root: str) -> DataFrame:
    """Per area and hour, seconds per mile relative to the area's all-day level."""
    return congestion.area_congestion_index(facts(spark, root))


# Companies -------------------------------------------------------------------


def normalize_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw company spellings with their merged key."""
    return companies.normalize_company_names(raw_trips(spark, root))


def company_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and share per company key (distinct trips)."""
    return companies.company_market_share(trips(spark, root, ["company", "trip_total"]))


def company_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and money per company key."""
    return companies.company_monthly_revenue(
        trips(spark, root, ["company", "trip_start_timestamp", "fare", "tips", "trip_total"])
    )


def company_fleet_size_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cabs and trips per cab, per company key and month."""
    return companies.company_fleet_size_monthly(trips(spark, root, ["company", "taxi_id", "trip_start_timestamp"]))


def top_earning_taxis_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Five highest-earning cabs per company key."""
    return companies.top_earning_taxis_per_company(trips(spark, root, ["company", "taxi_id", "trip_total"]))


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Tipping frequency and mean tip rate per payment key (distinct trips)."""
    return profiling.tip_rate_by_payment(trips(spark, root, ["payment_type", "fare", "tips"]))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips and money collected per start date, over distinct trips."""
    return demand.daily_revenue(trips(spark, root, ["trip_start_timestamp", "fare", "tips", "trip_total"]))


# Fleet -------------------------------------------------------------------------


def taxi_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per cab and day: trips, busy seconds, miles and revenue."""
    return fleet.taxi_daily_utilization(
        trips(spark, root, ["taxi_id", "trip_start_timestamp", "trip_seconds", "trip_miles", "trip_total"])
    )


def active_taxis_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips and distinct cabs per date and hour."""
    return fleet.active_taxis_by_hour(trips(spark, root, ["taxi_id", "trip_start_timestamp"]))


def taxi_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Working shifts per cab, split at breaks over four hours."""
    return fleet.taxi_shifts(trips(spark, root, ["taxi_id", "trip_start_timestamp", "trip_seconds", "trip_total"]))


def deadhead_flows(spark: SparkSession, root: str) -> DataFrame:
    """Empty moves between a cab's drop-off and next pickup area."""
    return fleet.deadhead_flows(
        trips(
            spark,
            root,
            ["taxi_id", "trip_start_timestamp", "trip_seconds", "pickup_community_area", "dropoff_community_area"],
        )
    )


# Approximate -------------------------------------------------------------------


def approx_distinct_taxis_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cabs per day (HyperLogLog)."""
    raw = raw_trips(spark, root).select("taxi_id", "trip_start_timestamp")
    return approx.approx_distinct_taxis_daily(parse_timestamps(raw, ["trip_start_timestamp"]))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare quantiles per payment type."""
    return approx.approx_fare_quantiles(facts(spark, root))


def approx_duration_quantiles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per start hour."""
    return approx.approx_duration_quantiles_by_hour(facts(spark, root))


def approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least one percent of fact trips."""
    return approx.approx_heavy_routes(facts(spark, root))


# Quality -------------------------------------------------------------------------


def _checked(spark: SparkSession, root: str, columns) -> DataFrame:
    """Distinct trips with the names of the rules that they break."""
    return quality.rule_checks(
        cleaning.distinct_rows(raw_trips(spark, root).select(*columns)),
        read_table(spark, root, "community_areas"),
        read_table(spark, root, "census_tracts"),
    )


def validate_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """(trip_id, rule) for every record rule a distinct trip breaks.

    Failing trips go to a quarantine table with their rules, the others to a
    table of valid trips, both with all columns.
    """
    failing, _ = quality.quarantine_trips(_checked(spark, root, RAW_COLUMNS), storage_root(spark, root, "taxi_trips", "checked"))
    return quality.validate_raw_trips(failing)


def quality_rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations and share of distinct trips per rule."""
    checked = _checked(spark, root, quality.RULE_INPUT_COLUMNS)
    return quality.quality_rule_summary(quality.validate_raw_trips(checked), raw_trips(spark, root))


def fare_per_mile_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips beyond three interquartile ranges of fare per mile."""
    return quality.fare_per_mile_outliers(
        trips(spark, root, ["fare", "trip_miles", "company", "payment_type"])
    )


# Cleaning ----------------------------------------------------------------------


def clean_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips without identifier columns, every row kept."""
    return cleaning.clean_raw_trips(raw_trips(spark, root))


def dedupe_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip_id with its number of copies."""
    return cleaning.dedupe_raw_trips(raw_trips(spark, root))


def format_trip_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Fact trip times with their display text."""
    return format_timestamps(facts(spark, root)).select(
        "trip_start_timestamp", "trip_end_timestamp", "formatted_timestamp", "formatted_end_timestamp"
    )


def overlapping_taxi_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that their cab cannot have driven, being on another trip for over 15 minutes of them."""
    return fleet.overlapping_taxi_trips(trips(spark, root, ["taxi_id", "trip_start_timestamp", "trip_seconds"]))
