"""Hand-checked results on eleven edge-case trips."""

from __future__ import annotations

import pytest

from fleetlens.operators import congestion, demand, profiling, warehouse
from fleetlens.operators.cleaning import fact_trips
from tests.rows import EDGE_TRIPS, raw_frame


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, EDGE_TRIPS)


@pytest.fixture(scope="module")
def fact(raw):
    return fact_trips(raw)


def test_dimension_and_fact_sizes(raw):
    assert warehouse.company_dim(raw).count() == 3
    assert warehouse.transaction_dim(raw).count() == 8
    assert warehouse.trip_fact(raw).count() == 9
    assert warehouse.trip_fact(raw, keep_null_keys=True).count() == 11


def test_mean_fare_by_profile_and_by_trip(raw, fact):
    by_profile = {r.payment_type: r.price for r in profiling.avg_fare_by_payment(profiling.payment_profiles(raw)).collect()}
    assert by_profile["Card"] == pytest.approx(40.083333, rel=1e-6)
    assert by_profile["Cash"] == pytest.approx(6.6875)
    by_trip = {r.payment_type: r.price for r in profiling.avg_fare_by_payment_per_trip(fact).collect()}
    assert by_trip["Card"] == pytest.approx(35.0625)
    assert by_trip["Cash"] == pytest.approx(7.35)


def test_null_profile(fact):
    assert tuple(profiling.null_profile(fact).first()) == (1, 1, 0, 1)


def test_null_profile_empty_input_is_zero(fact):
    assert tuple(profiling.null_profile(fact.limit(0)).first()) == (0, 0, 0, 0)


def test_fare_histogram_on_profiles_in_label_order(raw):
    rows = [tuple(r) for r in profiling.fare_histogram(profiling.payment_profiles(raw)).collect()]
    assert rows == [("$10-$20", 1), ("$20-$50", 1), ("$5-$10", 3), ("<$5", 1), (">$50", 2)]


def test_distance_histogram(fact):
    rows = [tuple(r) for r in profiling.distance_histogram(fact).collect()]
    assert rows == [("1-5 miles", 2), ("5-10 miles", 1), ("<1 mile", 3), (">10 miles", 3)]


def test_daily_trips_and_shrinking_moving_average(fact):
    daily = demand.daily_trips(fact)
    assert [r.num_trips for r in daily.collect()] == [2, 2, 1, 1, 1]
    means = [r.avg_num_trips for r in demand.daily_moving_average(daily).collect()]
    assert means == pytest.approx([1.5, 1.4, 1.4, 1.4, 1.25])


def test_anomalies_and_share(fact):
    assert [r.trip_seconds for r in profiling.too_fast_trips(fact).collect()] == [59]
    assert [r.trip_seconds for r in profiling.too_slow_trips(fact).collect()] == [3601]
    row = profiling.outlier_share(fact).first()
    assert (row.too_fast, row.too_slow, row.outliers, row.trip_count) == (1, 1, 2, 9)
    assert row.outlier_share == pytest.approx(2 / 9)


def test_route_congestion_skips_zero_miles_but_counts_them(fact):
    rows = [tuple(r) for r in congestion.route_congestion(fact, min_trips=2).collect()]
    assert rows == [(76, 8, pytest.approx(420.0))]
    assert congestion.route_congestion(fact, min_trips=3).count() == 0


def test_peak_hotspots_tie_break(fact):
    rows = [tuple(r) for r in demand.peak_hotspots(fact).collect()]
    assert rows == [(8, 17, 1), (76, 12, 1), (76, 20, 1)]


def test_fleet_recommendation_all_maintain(fact):
    rows = demand.fleet_recommendation(demand.demand_by_area_hour(fact)).collect()
    assert len(rows) == 9
    assert {r.fleet_recommendation for r in rows} == {"Maintain fleet"}


def test_daylight_saving_gap_keeps_wall_clock_hour(fact):
    hours = {r.trip_hour: r.trip_count for r in demand.trips_by_hour(fact).collect()}
    assert hours[2] == 1  # 02:30 on the spring-forward date stays hour 2
    assert hours[None] == 1
    assert sum(hours.values()) == 9
