"""Loading the API feed: typed records, quarantine, upserts into the trip store,
and the star warehouse built from each trip's latest delivered version.

The trip store is a log of parts. A merge adds one part with the trips that are
new or newer than the stored ones, and reading keeps each trip's newest row. No
stored file is ever changed, so the cost of a merge follows the feed, frames that
were read earlier stay valid, and a merge that failed leaves nothing half done.

Each row carries the version it came from (``fetched_at``, ``feed_seq``), so an
out-of-order record never replaces a later one, and the same feed adds nothing
when it is merged again. A part holds each trip once, so a store of one part is read
as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.warehouse import build_warehouse
from fleetlens.sources.catalog import complete_versions, write_version
from fleetlens.sources.feed import TYPED_COLUMNS, latest_versions, typed_or_rejected
from fleetlens.schema import RAW_SCHEMA, RESOLVED_COLUMNS
from fleetlens.session import reliable_checkpoint

# Ends the names of parts that hold each trip once.
ONCE = "once"

# Columns of the current-trip store, after its key and provenance columns.
STORE_COLUMNS = (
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


def load_api_feed(feed: DataFrame, path: str, source: str) -> tuple[DataFrame, DataFrame]:
    """Type every record once and store it; return the typed records and the quarantined bodies.

    Every ``feed_seq`` lands in exactly one of the two. A feed whose state
    ``source`` is already stored under ``path`` is not loaded again.
    """
    spark = feed.sparkSession
    typed = typed_or_rejected(feed)
    stored = complete_versions(spark, path, source) or [write_version(typed, path, ("rejected",), source)]
    found = spark.read.schema(typed.schema).parquet(stored[-1])
    return found.where("not rejected").select(*TYPED_COLUMNS), found.where("rejected").select("feed_seq", "page_offset", "body")


def store_schema() -> T.StructType:
    """Schema of the trip store."""
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    fields = [
        T.StructField("trip_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("feed_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
    for c in STORE_COLUMNS:
        dtype = T.TimestampNTZType() if c in ("trip_start_timestamp", "trip_end_timestamp") else types[c]
        fields.append(T.StructField(c, dtype))
    return T.StructType(fields)


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest row of every trip in the store under ``root``, or None before the first merge."""
    parts = complete_versions(spark, root)
    if not parts:
        return None
    rows = spark.read.schema(store_schema()).parquet(*parts)
    return rows if len(parts) == 1 and complete_versions(spark, root, ONCE) else newest_rows(rows)


def newest_rows(rows: DataFrame) -> DataFrame:
    """The row of the latest version of each trip; export rows come before all versions."""
    newest = F.max_by(F.struct(*rows.columns), F.struct("fetched_at", "feed_seq"))
    return rows.repartition("trip_id").groupBy(F.col("trip_id").alias("_id")).agg(newest.alias("r")).select("r.*")


def store_from_export(trips: DataFrame) -> DataFrame:
    """Initial store rows from export trips (provenance 'export', no version); copies may repeat."""
    return trips.select(
        "trip_id",
        F.lit("export").alias("source"),
        F.lit(None).cast("bigint").alias("feed_seq"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        *STORE_COLUMNS,
    )


def merge_into_store(
    spark: SparkSession, root: str, records: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Add feed records, and trips of ``initial`` that the store lacks, to the store; return the whole store.

    ``initial`` holds export rows (``store_from_export``); they never replace a
    stored trip.
    """
    columns = store_schema().fieldNames()
    feed = latest_versions(records).withColumn("source", F.lit("feed")).select(*columns)
    parts = complete_versions(spark, root)
    if parts:
        stored = spark.read.schema(store_schema()).parquet(*parts).select("trip_id", "fetched_at", "feed_seq")
        offered = feed.select("trip_id", F.struct("fetched_at", "feed_seq").alias("offered"))
        known = stored.join(offered, "trip_id").where(F.struct("fetched_at", "feed_seq") >= F.col("offered"))
        feed = feed.join(known.select("trip_id"), "trip_id", "left_anti")
        initial = None if initial is None else initial.join(stored.select("trip_id"), "trip_id", "left_anti")
    new = feed.select(*columns) if initial is None else newest_rows(initial.select(*columns).union(feed.select(*columns)))
    if parts:
        new = reliable_checkpoint(new)
    if not parts or not new.isEmpty():
        write_version(new, root, source=ONCE)
    return read_store(spark, root)


def build_warehouse_from_api(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Write and register the star warehouse from the feed's latest versions; return it resolved.

    Keys are the same content hashes as in the file load, so a company or a
    payment profile gets the same key from either source.
    """
    latest = reliable_checkpoint(latest_versions(records))  # three tables are built from it
    raw_like = latest.select(
        *[F.col(c) for c in latest.columns if c not in ("versions", "feed_seq", "fetched_at")],
        F.lit(None).cast("string").alias("pickup_centroid_location"),
        F.lit(None).cast("string").alias("dropoff_centroid_location"),
    )
    return build_warehouse(spark, raw_like, root).select(*RESOLVED_COLUMNS)
