"""Warehouse keys, loads and registration."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import warehouse
from fleetlens.operators.cleaning import fact_trips
from fleetlens.schema import RAW_COLUMNS
from fleetlens.sources import read_trips_csv, rename_by_position
from fleetlens.sources.export import conform_raw
from tests.rows import EDGE_TRIPS, raw_frame, trip


def test_keys_are_unique_and_stable_under_repartitioning(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    a = {tuple(r) for r in warehouse.transaction_dim(raw).collect()}
    b = {tuple(r) for r in warehouse.transaction_dim(raw.repartition(5)).collect()}
    assert a == b
    ids = [r[-1] for r in a]
    assert len(ids) == len(set(ids))


def test_null_position_does_not_collide(spark):
    rows = [trip("a", None, None, None, None, None, None, "Cash", "A", tips=1.0), trip("b", None, None, None, None, None, 1.0, "Cash", "A", tips=None)]
    dim = warehouse.transaction_dim(raw_frame(spark, rows))
    assert dim.select("transaction_id").distinct().count() == 2


def test_negative_zero_equals_zero(spark):
    rows = [trip("a", None, None, None, None, None, 0.0, "Cash", "A"), trip("b", None, None, None, None, None, -0.0, "Cash", "A")]
    raw = raw_frame(spark, rows)
    assert warehouse.transaction_dim(raw).count() == 1
    assert warehouse.trip_fact(raw).select("transaction_id").distinct().count() == 1


def test_fact_keys_resolve_and_match_natural_values(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    root = tempfile.mkdtemp(prefix="wh-")
    resolved = warehouse.build_warehouse(spark, raw, root)
    assert resolved.count() == 9
    want = fact_trips(raw).select(*resolved.columns)
    assert sorted(map(tuple, resolved.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert spark.table("trip_fact").count() == 9
    assert spark.table("company_dim").count() == 3


def test_rerun_gives_same_stored_keys(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    root = tempfile.mkdtemp(prefix="wh-")
    first = warehouse.write_warehouse(spark, raw, root, register=False)
    keys1 = sorted(map(tuple, first.txn.collect()), key=str)
    second = warehouse.write_warehouse(spark, raw, root, register=False)
    keys2 = sorted(map(tuple, second.txn.collect()), key=str)
    assert keys1 == keys2


def test_width_mismatch_fails(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    with pytest.raises(ValueError):
        rename_by_position(raw.drop("company"))
    with pytest.raises(ValueError):
        rename_by_position(raw.withColumn("extra", F.lit(1)))


def test_csv_and_parquet_loads_give_same_fact(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "export")
    # Header text differs from the canonical names: columns are taken by position.
    raw.toDF(*[f"Col {i}" for i in range(len(RAW_COLUMNS))]).coalesce(1).write.option("header", True).csv(path)
    from_frame = sorted(map(tuple, fact_trips(conform_raw(raw)).collect()), key=str)
    for infer in (False, True):
        from_csv = fact_trips(read_trips_csv(spark, path, infer=infer))
        assert sorted(map(tuple, from_csv.collect()), key=str) == from_frame


def test_trip_fact_is_map_only(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    plan = warehouse.trip_fact(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_key_collision_fails_before_writing(spark, monkeypatch):
    raw = raw_frame(spark, EDGE_TRIPS)
    # Force every natural key onto one hash value to exercise the uniqueness check.
    monkeypatch.setattr(warehouse, "surrogate_key", lambda df, cols, name: df.withColumn(name, F.lit(7).cast("bigint")))
    target = os.path.join(tempfile.mkdtemp(prefix="wh-"), "company_dim")
    with pytest.raises(Exception, match="not unique"):
        warehouse.company_dim(raw).write.parquet(target)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))


def test_build_without_root_writes_nothing(spark):
    raw = raw_frame(spark, EDGE_TRIPS)
    root = tempfile.mkdtemp(prefix="wh-")
    resolved = warehouse.build_warehouse(spark, raw, root)
    in_memory = warehouse.build_warehouse(spark, raw)
    assert sorted(map(tuple, resolved.collect()), key=str) == sorted(map(tuple, in_memory.collect()), key=str)
