"""API feed typing, quarantine, paged reads and the trip store merge."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import feed_merge
from fleetlens.schema import FEED_SCHEMA
from pyspark.sql import types as T

from fleetlens.sources.feed import feed_rejects, latest_versions, parse_feed_records, parse_json_records, read_paged_json, stream_paged_json

T0 = dt.datetime(2024, 5, 1, 10, 0)

# Made-up API records: quoted and bare numbers, an unknown key, an absent
# key, a location object, a cut-off body, an array and a scalar.
BODIES = [
    '{"trip_id": "a", "trip_seconds": "600", "trip_miles": 2.5, "fare": "10.25", "payment_type": "Cash", '
    '"trip_start_timestamp": "2024-05-01T08:00:00.000", ":@computed_region_x": "7", '
    '"pickup_centroid_location": {"type": "Point", "coordinates": [-91.1, 44.9]}, "pickup_centroid_latitude": "44.9"}',
    '{"trip_id": "a", "trip_seconds": 600, "fare": "11.00", "tips": "2", "trip_start_timestamp": "2024-05-01T08:00:00"}',
    '{"trip_id": "b", "trip_seconds": "abc", "pickup_community_area": "8"}',
    '{"trip_id": "c", "fare": "3.5"',
    "[1, 2, 3]",
    '"just text"',
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(i, T0 + dt.timedelta(hours=i), 0, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_typed_records_by_name(feed):
    rows = {r.feed_seq: r for r in parse_feed_records(feed).collect()}
    assert set(rows) == {0, 1, 2}
    assert rows[0].trip_seconds == 600 and rows[0].trip_miles == 2.5 and rows[0].fare == 10.25
    assert rows[0].pickup_centroid_latitude == 44.9
    assert rows[0].trip_start_timestamp == dt.datetime(2024, 5, 1, 8, 0)
    assert rows[1].trip_seconds == 600 and rows[1].tips == 2.0 and rows[1].trip_miles is None
    assert rows[2].trip_seconds is None and rows[2].pickup_community_area == 8


def test_rejects_complement_valid_records(feed):
    rejects = {r.feed_seq for r in feed_rejects(feed).collect()}
    valid = {r.feed_seq for r in parse_feed_records(feed).collect()}
    assert rejects == {3, 4, 5}
    assert rejects | valid == set(range(len(BODIES))) and not rejects & valid


def test_latest_version_wins(feed):
    latest = {r.trip_id: r for r in latest_versions(parse_feed_records(feed)).collect()}
    assert latest["a"].feed_seq == 1 and latest["a"].versions == 2 and latest["a"].fare == 11.0


def test_paged_reader_reads_each_page_once_and_short_last_page(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    records = [{"trip_id": f"t{i}", "fare": str(i)} for i in range(25)]
    for off in range(0, 25, 10):
        with open(os.path.join(folder, f"page-{off}.json"), "w") as fh:
            json.dump(records[off : off + 10], fh)
    df = read_paged_json(spark, limit=30, page_size=10, pages_folder=folder)
    rows = df.collect()
    assert len(rows) == 25
    assert sorted(json.loads(r.body)["trip_id"] for r in rows) == sorted(r["trip_id"] for r in records)
    assert df.rdd.getNumPartitions() == 3


def test_streamed_api_is_read_once_across_restarts(spark, tmp_path):
    pages = tmp_path / "pages"
    pages.mkdir()
    for upto in (25, 25, 38):  # the API grows while the stream is stopped; the second run finds nothing new
        for off in range(0, upto, 10):
            (pages / f"page-{off}.json").write_text(json.dumps([{"trip_id": f"t{i}"} for i in range(off, min(off + 10, upto))]))
        query = stream_paged_json(spark, pages_folder=str(pages), page_size=7).writeStream.format("parquet")
        query = query.option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ckpt")).start()
        query.processAllAvailable()
        query.stop()
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(json.loads(r.body)["trip_id"] for r in rows) == sorted(f"t{i}" for i in range(38))
    assert sorted(r.page_offset + r.record_index for r in rows) == list(range(38))


def test_repeated_keys_are_valid_and_the_last_one_counts(spark):
    # A body made up for the test.
    feed = spark.createDataFrame([(1, T0, 0, '{"trip_id": "a", "fare": "1", "fare": "2"}')], FEED_SCHEMA)
    assert feed_rejects(feed).count() == 0 and parse_feed_records(feed).first().fare == 2.0


def test_merge_is_idempotent_and_ignores_older_records(spark, feed):
    records = parse_feed_records(feed)
    root = tempfile.mkdtemp(prefix="store-")
    export = spark.createDataFrame(
        [("a", "X", dt.datetime(2024, 5, 1, 8, 0), None, 600, 2.5, 1, 2, 9.0, 0.0, 0.0, 0.0, 9.0, "Cash", "A"),
         ("z", "X", dt.datetime(2024, 5, 2, 8, 0), None, 60, 0.5, 1, 2, 4.0, 0.0, 0.0, 0.0, 4.0, "Cash", "A")],
        "trip_id string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz, "
        "trip_seconds int, trip_miles double, pickup_community_area int, dropoff_community_area int, fare double, "
        "tips double, tolls double, extras double, trip_total double, payment_type string, company string",
    )
    seed = feed_merge.store_from_export(export)
    first = {r.trip_id: r for r in feed_merge.merge_into_store(spark, root, records, seed).collect()}
    assert set(first) == {"a", "b", "z"}
    assert first["a"].source == "feed" and first["a"].feed_seq == 1 and first["a"].fare == 11.0
    assert first["a"].trip_miles is None  # absent in the chosen record, not taken from the export
    assert first["z"].source == "export" and first["z"].feed_seq is None
    again = {r.trip_id: tuple(r) for r in feed_merge.merge_into_store(spark, root, records).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    older = records.filter(F.col("feed_seq") == 0)
    after_old = {r.trip_id: r for r in feed_merge.merge_into_store(spark, root, older).collect()}
    assert after_old["a"].feed_seq == 1


def test_merge_keeps_stored_files_and_adds_new_export_trips(spark, feed):
    records = parse_feed_records(feed)
    root = tempfile.mkdtemp(prefix="store-")
    rows = [("a", "export"), ("z", "export"), ("new", "export")]
    export = spark.createDataFrame(rows, "trip_id string, source string")
    for field in feed_merge.store_schema().fields[2:]:
        export = export.withColumn(field.name, F.lit(None).cast(field.dataType))
    first = feed_merge.merge_into_store(spark, root, records, export.where("trip_id != 'new'"))
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}
    again = feed_merge.merge_into_store(spark, root, records, export)
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    assert {r.trip_id: r.source for r in first.collect()} == {"a": "feed", "b": "feed", "z": "export"}
    assert {r.trip_id: r.source for r in again.collect()} == {"a": "feed", "b": "feed", "z": "export", "new": "export"}


def test_a_merge_stores_each_trip_once(spark, feed):
    root = tempfile.mkdtemp(prefix="store-")
    export = spark.createDataFrame([("a",), ("z",), ("z",)], "trip_id string")  # a is in the feed too, z has a copy
    for name in feed_merge.STORE_COLUMNS:
        export = export.withColumn(name, F.lit(None).cast(feed_merge.store_schema()[name].dataType))
    merged = feed_merge.merge_into_store(spark, root, parse_feed_records(feed), feed_merge.store_from_export(export))
    stored = spark.read.option("recursiveFileLookup", True).parquet(root)
    expected = [("a", "feed"), ("b", "feed"), ("z", "export")]
    assert sorted((r.trip_id, r.source) for r in stored.collect()) == sorted((r.trip_id, r.source) for r in merged.collect()) == expected


def test_body_must_be_one_object(spark):
    # Bodies made up for the test: text after the object, two objects, white space around one.
    bodies = ['{"trip_id": "x"} y', '{"trip_id": "x"}{"trip_id": "y"}', '{"trip_id": "x"}, {}', '\n\t {"trip_id": "ok"} \n', "[]", "3", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r.trip_id for r in parse_json_records(df).collect()] == ["ok"]


def test_generic_json_records_with_own_schema(spark):
    df = spark.createDataFrame([('{"a": "1", "b": 2.5, "c": "x"}',), ('{"a": 7}',), ("oops",)], "text string")
    got = [tuple(r) for r in parse_json_records(df, "text", T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])).collect()]
    assert sorted(got, key=str) == sorted([(1, 2.5), (7, None)], key=str)
