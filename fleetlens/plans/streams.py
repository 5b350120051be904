"""Streaming reports over the trip feed and the pages of the trip API.

Each report runs its streaming job until the feed folder holds no unread
file (an ``availableNow`` trigger), then returns the job's stored result read
back as a batch DataFrame. Checkpoints and tables live under the session's
shared checkpoint folder, named after the input, so calling a report again
resumes from its checkpoint: already consumed records are not read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.context import storage_root, trips
from fleetlens.sources.feed import parse_feed_records
from fleetlens.sources.tables import table_path
from fleetlens.streaming import feed_stream as fs
from fleetlens.streaming import page_stream as ps
from fleetlens.streaming import trip_reports


def _where(spark: SparkSession, root: str, job: str, table: str = "trip_feed") -> tuple[str, str]:
    base = storage_root(spark, root, table, "streams", job)
    return f"{base}/table", f"{base}/checkpoint"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    # A glob, so the file source can watch a single table file as well as a folder of pages.
    return fs.feed_stream(spark, table_path(root, "trip_feed").replace(".parquet", "*.parquet"))


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips ingested from the feed stream (invalid bodies quarantined beside them)."""
    table, ckpt = _where(spark, root, "ingest")
    rejects = table + "_rejects"
    fs.start_feed_ingest(_stream(spark, root), table, rejects, ckpt).awaitTermination()
    return fs.read_ingested(spark, table)


def stream_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each trip from the feed stream, with its version count."""
    table, ckpt = _where(spark, root, "latest")
    fs.start_feed_latest(_stream(spark, root), table, ckpt).awaitTermination()
    return fs.read_latest(spark, table)


def stream_hourly_area_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per pickup area and start-hour window, up to seven days late."""
    table, ckpt = _where(spark, root, "hourly_pickups")
    records = parse_feed_records(_stream(spark, root)).withColumn("trip_id", F.coalesce("trip_id", F.lit("")))  # those without an id are one trip
    trip_reports.start_hourly_pickups(records, ["feed_seq"], table, ckpt).awaitTermination()
    return trip_reports.read_hourly_pickups(spark, table)


def stream_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed records delivered more than seven days after their trip started."""
    table, ckpt = _where(spark, root, "late_records")
    fs.start_late_records(_stream(spark, root), table, ckpt).awaitTermination()
    return spark.read.parquet(table)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return ps.page_stream(spark, table_path(root, "api_pages").replace(".parquet", "*.parquet"))


def stream_hourly_area_pickups_exact(spark: SparkSession, root: str) -> DataFrame:
    """Trips per start hour and pickup area from streamed API pages; the first on-time record of a trip counts."""
    table, ckpt = _where(spark, root, "exact_pickups", "api_pages")
    records = ps.typed_records(_pages(spark, root))
    trip_reports.start_hourly_pickups(records, ps.RECORD_ORDER, table, ckpt).awaitTermination()
    return trip_reports.read_hourly_pickups(spark, table)


def stream_route_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean seconds per mile of each route, kept current as streamed API pages correct trips."""
    table, ckpt = _where(spark, root, "route_congestion", "api_pages")
    records = ps.typed_records(_pages(spark, root))
    trip_reports.start_route_congestion(records, ps.RECORD_ORDER, table, ckpt).awaitTermination()
    return trip_reports.read_route_congestion(spark, table)


def stream_paged_api(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every page that the API answered, typed, each page once."""
    table, ckpt = _where(spark, root, "pages", "api_pages")
    ps.start_page_ingest(_pages(spark, root), table, ckpt).awaitTermination()
    return ps.read_pages(spark, table)


def stream_congestion_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which the streamed trips of an area were more than 1.5 times as slow per mile as past trips."""
    table, ckpt = _where(spark, root, "area_pace")
    trip_reports.start_area_pace(parse_feed_records(_stream(spark, root)), ["feed_seq"], table, ckpt).awaitTermination()
    past = trips(spark, root, ["trip_start_timestamp", "trip_seconds", "trip_miles", "pickup_community_area"])
    return trip_reports.slow_hours(spark, table, trip_reports.usual_pace(past))
