"""Load jobs: the star warehouse, partitioned fact storage and the API feed.

These jobs write tables. Their output goes under the session's shared
folder (see ``storage_root``). A rerun on the same input adds a new version, which
later reads take; frames that read an older one stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import feed_merge, paged_loads, versions, warehouse
from fleetlens.operators.ordering import sort_small
from fleetlens.operators.cleaning import parse_timestamps
from fleetlens.plans.context import raw_trips, storage_root
from fleetlens.sources.catalog import input_state, register_table, scan_table, write_version
from fleetlens.sources.feed import parse_feed_records
from fleetlens.sources.tables import read_table, table_path


def _out(spark: SparkSession, root: str, *parts: str, table: str = "taxi_trips") -> str:
    return storage_root(spark, root, table, *parts)


def _state(spark: SparkSession, root: str, table: str = "taxi_trips") -> str:
    return input_state(spark, table_path(root, table))


def build_company_dim(spark: SparkSession, root: str) -> DataFrame:
    """Write and register the company dimension; return it read back."""
    state = _state(spark, root)
    folder = write_version(warehouse.company_dim(raw_trips(spark, root)), _out(spark, root, "warehouse", "company_dim"), source=state)
    return register_table(spark, "company_dim", folder)


def build_transaction_dim(spark: SparkSession, root: str) -> DataFrame:
    """Write and register the payment-profile dimension; return it read back."""
    state = _state(spark, root)
    folder = write_version(warehouse.transaction_dim(raw_trips(spark, root)), _out(spark, root, "warehouse", "transaction_dim"), source=state)
    return register_table(spark, "transaction_dim", folder)


def build_trip_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write and register the trip fact, with the dimensions that resolve its keys."""
    build_trip_warehouse(spark, root)
    return scan_table(spark, "trip_fact")


def build_trip_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Whole batch load of the export into the star warehouse; the fact resolved to natural values."""
    state = _state(spark, root)
    return warehouse.build_warehouse(spark, raw_trips(spark, root), _out(spark, root, "warehouse"), source=state)


def _stored(spark: SparkSession, root: str) -> warehouse.Warehouse:
    """The stored warehouse of the export, built first if there is none of all its present files."""
    state, folder = _state(spark, root), _out(spark, root, "warehouse")
    stored = warehouse.stored_warehouse(spark, folder, source=state)
    return stored or warehouse.write_warehouse(spark, raw_trips(spark, root), folder, source=state)


def trip_details(spark: SparkSession, root: str) -> DataFrame:
    """Star join of the stored warehouse: fact trips with company and profile values."""
    wh = _stored(spark, root)
    return warehouse.trip_details(wh.fact, wh.company, wh.txn)


def preview_trip_fact(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the registered trip fact."""
    _stored(spark, root)
    return scan_table(spark, "trip_fact", n)


def write_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store fact trips partitioned by start month; rows per stored partition, read back.

    Null starts go to their own partition. Reading one month back touches
    only its folder, since the month is a directory partition.
    """
    path = _out(spark, root, "trip_fact_by_month")
    fact = warehouse.trip_fact(raw_trips(spark, root)).withColumn(
        "trip_month", F.date_format("trip_start_timestamp", "yyyy-MM")
    )
    folder = write_version(fact.hint("rebalance", "trip_month"), path, partition_by=("trip_month",))
    stored = spark.read.schema(fact.schema).parquet(folder)
    return stored.groupBy("trip_month").agg(F.count(F.lit(1)).alias("trip_count")).transform(sort_small, 
        F.col("trip_month").asc_nulls_first()
    )


def read_month(spark: SparkSession, path: str, month: str, schema) -> DataFrame:
    """Fact trips of one start month from the month-partitioned store (partition-pruned)."""
    return spark.read.schema(schema).parquet(path).filter(F.col("trip_month") == month)


# --- API feed ------------------------------------------------------------------


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_feed")


def _records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed and rejected records of all present files of the feed."""
    state = _state(spark, root, "trip_feed")
    return feed_merge.load_api_feed(_feed(spark, root), _out(spark, root, "records", table="trip_feed"), state)


def ingest_api_trips(spark: SparkSession, root: str) -> DataFrame:
    """Type every valid feed record and store it; invalid bodies go to quarantine."""
    typed, _ = _records(spark, root)
    return typed


def api_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed records whose body is not a JSON object (the quarantine of the API load)."""
    _, rejects = _records(spark, root)
    return rejects


def merge_feed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the feed into the trip store seeded from the export; one current row per trip."""
    records = parse_feed_records(_feed(spark, root))
    seed = feed_merge.store_from_export(parse_timestamps(raw_trips(spark, root)))
    store = feed_merge.merge_into_store(spark, _out(spark, root, "trip_store"), records, seed)
    return store.select("trip_id", "source", "feed_seq", *feed_merge.STORE_COLUMNS)


def build_warehouse_from_api(spark: SparkSession, root: str) -> DataFrame:
    """The star warehouse from each trip's latest delivered feed version."""
    records = parse_feed_records(_feed(spark, root))
    return feed_merge.build_warehouse_from_api(spark, records, _out(spark, root, "warehouse", table="trip_feed"))


def load_paged_api(spark: SparkSession, root: str) -> DataFrame:
    """One current row per trip from the complete loads among the recorded API responses.

    Failed responses and incomplete loads are stored beside the trips.
    """
    folder = _out(spark, root, "paged_loads", table="api_pages")
    return paged_loads.load_pages(spark, read_table(spark, root, "api_pages"), folder).trips


def trip_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Store and return every version of each trip in the feed, with the columns each correction changed."""
    history = versions.trip_version_history(parse_feed_records(_feed(spark, root)))
    return spark.read.parquet(write_version(history, _out(spark, root, "trip_versions", table="trip_feed")))
