"""Streaming loads of the trip API feed.

The feed lands as Parquet files of delivered records; ``feed_stream`` reads
them as a file stream. Every job keeps its progress in a checkpoint folder,
so after a stop (or a lost driver) it resumes where it left off, and every
sink is idempotent per micro-batch id, so a batch that is replayed after a
failure overwrites its own earlier output instead of adding to it.

Tables written by ``foreachBatch`` sinks are kept in parts (see ``parts``), which
the ``read_*`` functions fold: an upsert never rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import FEED_SCHEMA
from fleetlens.sources.feed import feed_rejects, parse_feed_records
from fleetlens.streaming.parts import read_parts, run_stream, write_part

# Columns of the streamed trip table.
STREAM_TRIP_COLUMNS = (
    "feed_seq",
    "fetched_at",
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
)

# Columns kept for each trip's current version.
LATEST_COLUMNS = (
    "feed_seq",
    "fetched_at",
    "trip_start_timestamp",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "trip_total",
    "payment_type",
    "company",
)

LATENESS_MICROS = 7 * 24 * 3600 * 1_000_000



def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered feed records from the Parquet files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _lateness_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("trip_start_timestamp"), F.col("fetched_at"))


# --- typed ingest ---------------------------------------------------------------


def start_feed_ingest(
    stream: DataFrame, trips_table: str, rejects_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append typed records to ``trips_table`` and invalid bodies to ``rejects_table``.

    Each micro-batch is written to its own ``batch_id`` folder with overwrite,
    so a replayed batch replaces its earlier attempt: no record is lost or
    repeated across stops and restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_part(parse_feed_records(batch).select(*STREAM_TRIP_COLUMNS), trips_table, batch_id)
            write_part(feed_rejects(batch), rejects_table, batch_id)
        finally:
            batch.unpersist()

    return run_stream(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_ingested(spark: SparkSession, trips_table: str) -> DataFrame:
    """The streamed trip table (all batches so far)."""
    return read_parts(spark, trips_table, parse_feed_records(_no_feed(spark)).select(*STREAM_TRIP_COLUMNS).schema)


def read_rejects(spark: SparkSession, rejects_table: str) -> DataFrame:
    """The records whose body was not a JSON object, as they came."""
    return read_parts(spark, rejects_table, feed_rejects(_no_feed(spark)).schema)


def _no_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_SCHEMA)


# --- latest version per trip ---------------------------------------------------


def latest_in_batch(records: DataFrame) -> DataFrame:
    """Each trip's latest record (greatest fetched_at, then feed_seq) and its number of versions."""
    return records.groupBy("trip_id").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), F.struct("fetched_at", "feed_seq")).alias("r"),
        F.count(F.lit(1)).alias("versions"),
    ).select("trip_id", "r.feed_seq", "r.fetched_at", "versions", *[f"r.{c}" for c in LATEST_COLUMNS[2:]])


def fold_latest(rows: DataFrame) -> DataFrame:
    """One row per trip from those of several batches; order of arrival does not matter."""
    latest = F.max_by(F.struct("feed_seq", *LATEST_COLUMNS[1:]), F.struct("fetched_at", "feed_seq")).alias("r")
    return rows.groupBy("trip_id").agg(latest, F.sum("versions").alias("versions")).select(
        "trip_id", "r.feed_seq", "r.fetched_at", "versions", *[f"r.{c}" for c in LATEST_COLUMNS[2:]]
    )


def start_feed_latest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each micro-batch's latest record and count per trip; the stream itself keeps no state."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_part(latest_in_batch(parse_feed_records(batch)), table, batch_id, fold_latest)

    return run_stream(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Current row per trip, folded from the batches."""
    return fold_latest(read_parts(spark, table, latest_in_batch(parse_feed_records(_no_feed(spark))).schema))


# --- late records ------------------------------------------------------------------


def late_records_stream(stream: DataFrame) -> DataFrame:
    """Records delivered more than seven days after their trip started, with their lateness."""
    typed = parse_feed_records(stream)
    late = F.col("trip_start_timestamp").isNotNull() & (_lateness_micros() > LATENESS_MICROS)
    return typed.filter(late).select(
        "feed_seq",
        "trip_id",
        "trip_start_timestamp",
        "fetched_at",
        (_lateness_micros() / 3.6e9).alias("lateness_hours"),
    )


def start_late_records(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append late records to their own Parquet table (file sink: exactly-once via its commit log)."""
    query = late_records_stream(stream).writeStream.format("parquet").option("path", table)
    return run_stream(query, checkpoint, available_now)
