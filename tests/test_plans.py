"""Physical plans: pushdown, top-k, no Python in the hot path, bounded broadcasts."""

from __future__ import annotations

import pytest

from fleetlens.operators import quality
from fleetlens.plans import reports
from fleetlens.plans.context import trips
from fleetlens.sources.tables import read_table


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_anomaly_filter_pushes_into_scan(spark, sf001):
    plan = _plan(reports.too_fast_trips(spark, sf001))
    assert "IsNotNull(company)" in plan and "LessThan(trip_seconds,60)" in plan
    assert "GreaterThan(trip_miles,10.0)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.trips_by_hour(spark, sf001))
    assert "ReadSchema: struct<trip_start_timestamp:string,fare:double,tips:double,tolls:double,extras:double,payment_type:string,company:string>" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(reports.top_pickup_areas(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_fact_reports_run_without_python(spark, sf001):
    for name in ("trip_count", "trips_by_hour", "route_congestion", "fleet_recommendation", "od_matrix"):
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_grouped_reports_aggregate_before_shuffle(spark, sf001):
    plan = _plan(reports.demand_by_area_hour(spark, sf001))
    assert "partial_count" in plan


def test_month_filter_prunes_partitions(spark, sf0001):
    from fleetlens.plans import loads
    from fleetlens.operators.warehouse import trip_fact
    from fleetlens.plans.context import raw_trips
    from pyspark.sql import functions as F

    counts = {r.trip_month: r.trip_count for r in loads.write_trips_by_month(spark, sf0001).collect()}
    assert None in counts or all(counts)
    schema = trip_fact(raw_trips(spark, sf0001)).withColumn("trip_month", F.lit("x")).schema
    path = loads._out(spark, sf0001, "trip_fact_by_month")
    month = loads.read_month(spark, path, "2024-03", schema)
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(trip_month" in plan and "(trip_month#" in plan
    assert month.count() == counts["2024-03"]


def test_small_lookup_files_are_broadcast(spark, sf001):
    lookups = [read_table(spark, sf001, t) for t in ("community_areas", "census_tracts")]
    plan = _plan(quality.rule_checks(trips(spark, sf001), *lookups))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
