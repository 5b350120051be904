"""Invariants across reports: counts add up, ANSI mode does not change results."""

from __future__ import annotations

import pytest

from fleetlens.operators.cleaning import fill_unknown_areas
from fleetlens.plans import reports
from tests.compare import rows_of, same_rows
from tests.rows import EDGE_TRIPS, raw_frame


def test_grouped_counts_sum_to_trip_count(spark, sf001):
    total = reports.trip_count(spark, sf001).first()[0]
    assert sum(r.trip_count for r in reports.distance_histogram(spark, sf001).collect()) == total
    assert sum(r.trip_count for r in reports.trips_by_hour(spark, sf001).collect()) == total
    assert sum(r.trip_count for r in reports.trips_by_weekday(spark, sf001).collect()) == total
    assert sum(r.total_trips for r in reports.demand_by_area_hour(spark, sf001).collect()) == total
    assert sum(r.trip_count for r in reports.fare_histogram_per_trip(spark, sf001).collect()) == total
    assert abs(sum(r.trip_share for r in reports.od_matrix(spark, sf001).collect()) - 1.0) < 1e-9


@pytest.mark.parametrize(
    "name", ["route_congestion_peak_offpeak", "area_congestion_index", "speed_by_hour", "validate_raw_trips", "taxi_shifts"]
)
def test_ansi_mode_does_not_change_results(spark, sf001, name):
    results = {}
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results[ansi] = rows_of(getattr(reports, name)(spark, sf001).toPandas())
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert same_rows(results["true"], results["false"]) is None


def test_fill_unknown_areas_with_a_label(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    labelled = fill_unknown_areas(raw, "Outside the city")
    values = {r.pickup_community_area for r in labelled.collect()}
    assert "Outside the city" in values and "76" in values
