"""Record rules, exact quartiles and fare-per-mile outliers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import quality, ranks
from fleetlens.operators.cleaning import dedupe_raw_trips, distinct_trips
from fleetlens.plans.context import raw_trips
from tests.rows import raw_frame, raw_row


def test_value_at_rank_matches_sort_through_several_rounds(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=20000), np.full(3000, 0.25), rng.exponential(size=5000)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ordered = np.sort(values)
    for k in (1, 7, 9000, 14000, 20500, len(values)):
        assert ranks.value_at_rank(df, "v", k, final_rows=500) == ordered[k - 1]
    assert ranks.value_at_rank(df, "v", len(values) + 1) is None


def test_nearest_rank_positions():
    assert ranks.nearest_rank(0.25, 4) == 1
    assert ranks.nearest_rank(0.75, 4) == 3
    assert ranks.nearest_rank(0.5, 5) == 3
    assert ranks.nearest_rank(0.9, 10) == 9


def test_fare_per_mile_outliers_against_numpy(spark, sf001):
    from fleetlens.plans.context import trips

    t = trips(spark, sf001, ["fare", "trip_miles", "company", "payment_type"])
    got = {r.trip_id for r in quality.fare_per_mile_outliers(t).collect()}
    pdf = t.filter(F.col("fare").isNotNull() & (F.col("trip_miles") >= 0.5)).toPandas()
    v = np.sort((pdf.fare / pdf.trip_miles).to_numpy())
    n = len(v)
    q1, q3 = v[math.ceil(0.25 * n) - 1], v[math.ceil(0.75 * n) - 1]
    iqr = q3 - q1
    fpm = pdf.fare / pdf.trip_miles
    want = set(pdf.trip_id[(fpm < q1 - 3 * iqr) | (fpm > q3 + 3 * iqr)])
    assert got == want and len(got) > 0


def test_rules_on_crafted_rows(spark):
    areas = spark.createDataFrame([(8, "A", "S", 0.0, 0.0, 1.0, False), (32, "B", "S", 0.0, 0.0, 1.0, False)],
                                  "area_id int, area_name string, side string, centroid_latitude double, centroid_longitude double, land_sq_miles double, is_airport boolean")
    tracts = spark.createDataFrame([(100, 8, 0.0, 0.0), (200, 32, 0.0, 0.0)], "tract_id bigint, area_id int, centroid_latitude double, centroid_longitude double")
    base = dict(trip_start_timestamp="01/01/2024 10:00:00 AM", trip_end_timestamp="01/01/2024 10:10:00 AM", trip_seconds=600,
                fare=10.0, tips=1.0, tolls=0.0, extras=0.0, trip_total=11.0, pickup_community_area=8, dropoff_community_area=32,
                pickup_census_tract=100, dropoff_census_tract=200)
    cases = {
        "ok": {},
        "m": dict(trip_start_timestamp=None),
        "u": dict(trip_start_timestamp="N/A"),
        "e": dict(trip_end_timestamp="2024-13-01T00:00:00"),
        "b": dict(trip_end_timestamp="01/01/2024 09:00:00 AM", trip_seconds=None),
        "d": dict(trip_seconds=2000),
        "n": dict(tips=-1.0, trip_total=9.0),
        "t": dict(trip_total=11.5),
        "a": dict(dropoff_community_area=99, dropoff_census_tract=None),
        "x": dict(pickup_census_tract=200),
        "y": dict(pickup_census_tract=999),
        "z": dict(pickup_community_area=None),
    }
    rows = [raw_row(trip_id=k, **{**base, **v}) for k, v in cases.items()]
    checked = quality.rule_checks(raw_frame(spark, rows), areas, tracts)
    got = {}
    for r in quality.validate_raw_trips(checked).collect():
        got.setdefault(r.trip_id, set()).add(r.rule)
    assert "ok" not in got
    assert got["m"] == {"start_missing"}
    assert got["u"] == {"start_unparseable"}
    assert got["e"] == {"end_unparseable"}
    assert got["b"] == {"end_before_start"}
    assert got["d"] == {"duration_mismatch"}
    assert got["n"] == {"negative_money"}
    assert got["t"] == {"total_mismatch"}
    assert got["a"] == {"area_unknown"}
    assert got["x"] == {"tract_area_mismatch"}
    assert got["y"] == {"tract_area_mismatch"}
    assert got["z"] == {"tract_area_mismatch"}
    failing, valid = quality.quarantine_trips(checked, spark.conf.get("spark.checkpoint.dir") + "/q-test")
    assert [r.trip_id for r in valid.collect()] == ["ok"]


def test_summary_counts_each_rule_once_per_trip(spark, sf001):
    from fleetlens.plans import reports

    v = reports.validate_raw_trips(spark, sf001)
    s = {r.rule: r for r in reports.quality_rule_summary(spark, sf001).collect()}
    per_rule = {r.rule: r.n for r in v.groupBy("rule").agg(F.countDistinct("trip_id").alias("n")).collect()}
    assert {k: r.violations for k, r in s.items()} == per_rule


def test_copies_are_looked_for_after_they_were_brought_together(spark, sf0001):
    """Otherwise each task would hold all trips of its file in memory."""
    for df in (dedupe_raw_trips(raw_trips(spark, sf0001)), distinct_trips(raw_trips(spark, sf0001))):
        below = df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
        assert "FileScan" in below and "Aggregate" not in below
