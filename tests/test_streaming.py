"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.sources.feed import parse_feed_records
from fleetlens.sources.tables import read_table
from fleetlens.streaming import feed_stream as fs
from fleetlens.streaming import trip_reports


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return read_table(spark, sf0001, "trip_feed")


def _pages(feed, folder, lo, hi):
    """Land feed records with lo <= page_offset < hi as one Parquet file per page."""
    part = feed.filter((F.col("page_offset") >= lo) & (F.col("page_offset") < hi))
    for (off,) in part.select("page_offset").distinct().orderBy("page_offset").collect():
        part.filter(F.col("page_offset") == off).coalesce(1).write.parquet(os.path.join(folder, f"page={off:08d}"))


def hourly_pickups(stream, table, checkpoint):
    return trip_reports.start_hourly_pickups(parse_feed_records(stream), ["feed_seq"], table, checkpoint)


def _glob(folder):
    return os.path.join(folder, "page=*", "*.parquet")


def test_ingest_survives_restarts(spark, feed):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    table, rejects, ckpt = os.path.join(out, "t"), os.path.join(out, "r"), os.path.join(out, "c")
    top = feed.agg(F.max("page_offset")).first()[0]
    cut = top // 2
    _pages(feed, land, 0, cut)
    fs.start_feed_ingest(fs.feed_stream(spark, _glob(land), 1), table, rejects, ckpt).awaitTermination()
    fs.start_feed_ingest(fs.feed_stream(spark, _glob(land), 1), table, rejects, ckpt).awaitTermination()  # nothing new
    _pages(feed, land, cut, top + 1)
    fs.start_feed_ingest(fs.feed_stream(spark, _glob(land), 1), table, rejects, ckpt).awaitTermination()
    got = fs.read_ingested(spark, table)
    want = parse_feed_records(feed).select(*fs.STREAM_TRIP_COLUMNS)
    assert got.count() == want.count() == got.select("feed_seq").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert fs.read_rejects(spark, rejects).count() + got.count() == feed.count()


def test_latest_and_hourly_and_late_after_restart(spark, feed):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    top = feed.agg(F.max("page_offset")).first()[0]
    jobs = {
        "latest": fs.start_feed_latest,
        "hourly": hourly_pickups,
        "late": fs.start_late_records,
    }
    for lo, hi in ((0, top // 2), (top // 2, top + 1)):
        _pages(feed, land, lo, hi)
        for name, start in jobs.items():
            start(fs.feed_stream(spark, _glob(land), 1), os.path.join(out, name), os.path.join(out, name + "_ckpt")).awaitTermination()

    typed = parse_feed_records(feed)
    latest = {r.trip_id: r for r in fs.read_latest(spark, os.path.join(out, "latest")).collect()}
    for r in typed.groupBy("trip_id").agg(
        F.max_by("feed_seq", F.struct("fetched_at", "feed_seq")).alias("s"), F.count(F.lit(1)).alias("n")
    ).collect():
        assert latest[r.trip_id].feed_seq == r.s and latest[r.trip_id].versions == r.n

    lateness = F.timestamp_diff("MICROSECOND", "trip_start_timestamp", "fetched_at")
    on_time = typed.filter(F.col("trip_start_timestamp").isNotNull() & (lateness <= 7 * 86400 * 10**6))
    first = on_time.groupBy("trip_id").agg(F.min_by(F.struct("trip_start_timestamp", "pickup_community_area"), "feed_seq").alias("r"))
    want = first.groupBy(F.date_trunc("hour", "r.trip_start_timestamp").alias("window_start"), F.col("r.pickup_community_area").alias("pickup_community_area")).agg(F.count(F.lit(1)).alias("trips"))
    got = trip_reports.read_hourly_pickups(spark, os.path.join(out, "hourly"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    late = spark.read.parquet(os.path.join(out, "late"))
    want_late = typed.filter(F.col("trip_start_timestamp").isNotNull() & (lateness > 7 * 86400 * 10**6))
    assert sorted(r.feed_seq for r in late.collect()) == sorted(r.feed_seq for r in want_late.collect())


def test_latest_ignores_records_arriving_out_of_order(spark, feed):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    top = feed.agg(F.max("page_offset")).first()[0]
    table, ckpt = os.path.join(out, "latest"), os.path.join(out, "latest_ckpt")
    # Newest pages first, so older versions of a trip arrive after newer ones.
    for lo, hi in ((top // 2, top + 1), (0, top // 2)):
        _pages(feed, land, lo, hi)
        fs.start_feed_latest(fs.feed_stream(spark, _glob(land), 1), table, ckpt).awaitTermination()
    typed = parse_feed_records(feed)
    want = {
        r.trip_id: (r.s, r.n)
        for r in typed.groupBy("trip_id")
        .agg(F.max_by("feed_seq", F.struct("fetched_at", "feed_seq")).alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {r.trip_id: (r.feed_seq, r.versions) for r in fs.read_latest(spark, table).collect()}
    assert got == want


def deliveries(spark, folder, page, rows):
    """Land made-up records (feed_seq, trip, start, fetched, area) as one page."""
    data = [(n, dt.datetime.fromisoformat(got), 0, json.dumps({"trip_id": t, "trip_start_timestamp": start, "pickup_community_area": str(a)})) for n, t, start, got, a in rows]
    df = spark.createDataFrame(data, "feed_seq long, fetched_at timestamp, page_offset long, body string")
    df.coalesce(1).write.parquet(os.path.join(folder, f"page={page:08d}"))


def test_future_start_makes_no_other_trip_late_and_least_sequence_wins(spark):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    table, ckpt = os.path.join(out, "t"), os.path.join(out, "c")
    deliveries(spark, land, 1, [(1, "future", "2025-06-01T10:00:00", "2024-05-01T12:00:00", 1)])
    deliveries(spark, land, 2, [(3, "b", "2024-05-01T10:15:00", "2024-05-01T13:00:00", 32), (2, "b", "2024-05-01T10:15:00", "2024-05-01T13:00:00", 8), (4, "c", "2024-05-01T10:30:00", "2024-05-01T13:00:00", 8)])
    deliveries(spark, land, 3, [(5, "b", "2024-05-01T10:15:00", "2024-05-02T13:00:00", 9)])
    hourly_pickups(fs.feed_stream(spark, _glob(land), 1), table, ckpt).awaitTermination()
    got = {(str(r.window_start), r.pickup_community_area): r.trips for r in trip_reports.read_hourly_pickups(spark, table).collect()}
    assert got == {("2025-06-01 10:00:00", 1): 1, ("2024-05-01 10:00:00", 8): 2}


def test_reading_before_any_batch_gives_no_rows(spark):
    nowhere = os.path.join(tempfile.mkdtemp(prefix="out-"), "none")
    assert trip_reports.read_hourly_pickups(spark, nowhere).count() == fs.read_latest(spark, nowhere).count() == 0
