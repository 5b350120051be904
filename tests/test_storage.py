"""Stored tables outlive sessions and the frames that read them."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import warehouse
from fleetlens.plans import loads, reports
from fleetlens.plans.context import storage_root
from fleetlens.sources.catalog import complete_versions, write_version
from fleetlens.session import shared_root


def test_storage_does_not_depend_on_the_application(spark, sf0001):
    root = storage_root(spark, sf0001, "taxi_trips", "x")
    assert root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert spark.sparkContext.applicationId not in root and root == storage_root(spark, sf0001, "taxi_trips", "x")
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize(
    "first, second",
    [
        (loads.ingest_api_trips, loads.api_record_rejects),
        (loads.build_trip_warehouse, loads.trip_details),
        (loads.build_trip_fact, loads.preview_trip_fact),
        (loads.merge_feed_corrections, loads.merge_feed_corrections),
    ],
)
def test_frames_stay_readable_after_other_jobs(spark, sf0001, first, second):
    for one, other in ((first, second), (second, first)):
        frame = one(spark, sf0001)
        other(spark, sf0001).count()
        assert frame.count() >= 0  # fails if its files are gone


def test_reads_of_stored_tables_write_nothing(spark, sf0001):
    loads.trip_details(spark, sf0001)
    folder = storage_root(spark, sf0001, "taxi_trips", "warehouse", "trip_fact")
    before = complete_versions(spark, folder)
    loads.trip_details(spark, sf0001).count()
    loads.preview_trip_fact(spark, sf0001).count()
    assert complete_versions(spark, folder) == before


def test_files_added_later_are_part_of_stored_tables(spark, sf0001, tmp_path):
    reports_of = {"trip_feed": (loads.ingest_api_trips, loads.api_record_rejects), "taxi_trips": (loads.trip_details, lambda *a: loads.preview_trip_fact(*a, n=10**6))}
    for table, both in reports_of.items():
        rows = pq.read_table(f"{sf0001}/{table}.parquet")
        if table == "trip_feed":  # the first body is broken on purpose, made up for this test
            bodies = ["{cut off", *rows["body"].to_pylist()[1:]]
            rows = rows.set_column(rows.schema.get_field_index("body"), "body", [bodies])
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()
        pq.write_table(rows, folder / "page-1.parquet")
        before = [report(spark, str(tmp_path)).count() for report in both]
        pq.write_table(rows, folder / "page-2.parquet")
        assert [report(spark, str(tmp_path)).count() for report in both] == [2 * n for n in before] and all(before)


def test_failed_write_leaves_the_current_version(spark, sf0001, monkeypatch):
    folder = storage_root(spark, sf0001, "taxi_trips", "collision")
    write_version(spark.range(3), folder)
    raw = loads.raw_trips(spark, sf0001)
    monkeypatch.setattr(warehouse, "surrogate_key", lambda df, cols, name: df.withColumn(name, F.lit(7).cast("bigint")))
    with pytest.raises(Exception, match="not unique"):
        write_version(warehouse.company_dim(raw), folder)
    assert spark.read.parquet(complete_versions(spark, folder)[-1]).count() == 3


def test_validation_stores_failing_and_valid_trips(spark, sf0001):
    broken = reports.validate_raw_trips(spark, sf0001)
    stored = spark.read.parquet(complete_versions(spark, storage_root(spark, sf0001, "taxi_trips", "checked"))[-1]).withColumn("quarantined", F.col("quarantined") == "true")
    raw = loads.raw_trips(spark, sf0001)
    assert stored.count() == raw.select("trip_id").distinct().count() and set(raw.columns) <= set(stored.columns)
    assert stored.where("quarantined").count() == broken.select("trip_id").distinct().count() > 0
