"""Sketch-based reports stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetlens.plans import reports
from fleetlens.plans.context import facts, raw_trips
from fleetlens.operators.cleaning import parse_timestamps


def test_distinct_taxis_within_five_percent(spark, sf001):
    got = {r.trip_date: r.approx_taxis for r in reports.approx_distinct_taxis_daily(spark, sf001).collect()}
    raw = parse_timestamps(raw_trips(spark, sf001).select("taxi_id", "trip_start_timestamp"), ["trip_start_timestamp"])
    exact = raw.filter(F.col("trip_start_timestamp").isNotNull()).groupBy(F.to_date("trip_start_timestamp").alias("d")).agg(
        F.countDistinct("taxi_id").alias("n")
    )
    for r in exact.collect():
        assert abs(got[r.d] - r.n) <= 0.05 * r.n


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fare_quantile_ranks(spark, sf001):
    fact = facts(spark, sf001)
    fares = {}
    for r in fact.select("payment_type", "fare").collect():
        fares.setdefault(r.payment_type, []).append(r.fare)
    for r in reports.approx_fare_quantiles(spark, sf001).collect():
        vals = fares[r.payment_type]
        assert r.trips == len(vals)
        for q, v in ((0.5, r.p50_fare), (0.9, r.p90_fare), (0.99, r.p99_fare)):
            assert v in vals and _rank_ok(vals, v, q)


def test_heavy_routes_bounds(spark, sf001):
    fact = facts(spark, sf001)
    total = fact.count()
    exact = {(r[0], r[1]): r[2] for r in fact.filter("pickup_community_area != dropoff_community_area").groupBy(
        "pickup_community_area", "dropoff_community_area").count().collect()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_heavy_routes(spark, sf001).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total
