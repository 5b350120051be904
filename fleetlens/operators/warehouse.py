"""The star warehouse: company and payment-profile dimensions and the trip fact.

Surrogate keys are 64-bit hashes of the natural key, so they are the same on
every run and under any partitioning, and any task can compute a trip's keys
from its own row. The fact therefore needs no lookup join: it is a filter and
a projection of the export, and its keys resolve in the dimensions by
construction (both are derived from the same values by the same function).

Each dimension is the distinct natural keys with their hash. A scalar
subquery counts hash values carried by more than one natural key; Spark runs
it before producing the dimension rows, so a collision fails the job before
anything is written instead of storing a duplicate key.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.cleaning import fill_unknown_areas, has_fact_keys, parse_timestamps
from fleetlens.schema import FACT_COLUMNS, PROFILE_COLUMNS, RESOLVED_COLUMNS
from fleetlens.sources.catalog import complete_versions, register_table, write_version


def _normalised(df: DataFrame, name: str) -> Column:
    """Value used for hashing: -0.0 reads as 0.0 so equal numbers hash equally."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def surrogate_key(df: DataFrame, natural_cols, name: str) -> DataFrame:
    """Add column ``name``: a 64-bit hash of the natural key.

    Each value is hashed together with its own null flag, so a null in one
    position never hashes like a null in another.
    """
    parts = []
    for c in natural_cols:
        parts.extend([F.col(c).isNull(), _normalised(df, c)])
    return df.withColumn(name, F.xxhash64(*parts))


def _dimension(trips: DataFrame, natural_cols, key: str) -> DataFrame:
    distinct = trips.select(*[_normalised(trips, c).alias(c) for c in natural_cols]).distinct()
    keyed = surrogate_key(distinct, natural_cols, key)
    # Ids carried by more than one natural key; a scalar subquery, so Spark
    # evaluates it before the dimension rows are produced (and written).
    collisions = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).agg(F.count(F.lit(1))).scalar()
    checked_key = F.when(collisions > 0, F.raise_error(F.lit(f"{key} is not unique: two natural keys share a hash"))).otherwise(F.col(key))
    return keyed.select(*natural_cols, checked_key.cast("bigint").alias(key))


def company_dim(trips: DataFrame) -> DataFrame:
    """Distinct company texts (exact, null kept as one row) with ``company_id``."""
    return _dimension(trips, ["company"], "company_id")


def transaction_dim(trips: DataFrame) -> DataFrame:
    """Distinct (fare, tips, tolls, extras, payment_type) profiles with ``transaction_id``."""
    return _dimension(trips, list(PROFILE_COLUMNS), "transaction_id")


def trip_fact(trips: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Fact rows with both surrogate keys, parsed times and areas filled with 0.

    By default a trip whose company or any profile value is null is left out,
    as a plain-equality lookup would drop it. ``keep_null_keys=True`` keeps
    every trip; its keys then point at the dimension rows holding the nulls.
    """
    df = trips if keep_null_keys else trips.filter(has_fact_keys())
    df = fill_unknown_areas(parse_timestamps(df))
    df = surrogate_key(df, ["company"], "company_id")
    df = surrogate_key(df, list(PROFILE_COLUMNS), "transaction_id")
    return df.select(*FACT_COLUMNS)


def trip_details(fact: DataFrame, company: DataFrame, txn: DataFrame) -> DataFrame:
    """Star join: each fact trip with its company name and payment-profile values.

    Join strategy is left to Spark: a stored dimension under the broadcast
    threshold is broadcast, a larger one is joined by shuffle.
    """
    return (
        fact.join(company, "company_id")
        .join(txn.drop("payment_type"), "transaction_id")
        .select(
            "trip_start_timestamp",
            "trip_end_timestamp",
            "trip_miles",
            "company",
            "fare",
            "tips",
            "tolls",
            "extras",
            "payment_type",
        )
    )


def resolved_fact(fact: DataFrame, company: DataFrame, txn: DataFrame) -> DataFrame:
    """The fact with both keys replaced by their natural values (16 columns)."""
    return (
        fact.join(company, "company_id")
        .join(txn.drop("payment_type"), "transaction_id")
        .select(*RESOLVED_COLUMNS)
    )


@dataclass
class Warehouse:
    """Paths and frames of the three stored warehouse tables."""

    root: str
    company: DataFrame
    txn: DataFrame
    fact: DataFrame

    def resolved(self) -> DataFrame:
        return resolved_fact(self.fact, self.company, self.txn)


TABLE_NAMES = ("company_dim", "transaction_dim", "trip_fact")


def write_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    register: bool = True,
    partition_fact_by_month: bool = False,
    source: str = "",
) -> Warehouse:
    """Build the three tables from the raw export, write them under ``root`` and register them.

    Each table is an independent scan of the export (projection and filters
    pushed into it), so nothing is cached and a lost executor only costs the
    tasks it held. The three writes are submitted as concurrent Spark jobs,
    which share the executors instead of running one after another. The fact
    is a map-only job. ``source`` names the state of the export.
    """
    paths = {name: os.path.join(root, name) for name in TABLE_NAMES}
    fact = trip_fact(raw)
    partition_by = ()
    if partition_fact_by_month:
        fact = fact.withColumn("trip_month", F.date_format("trip_start_timestamp", "yyyy-MM"))
        partition_by = ("trip_month",)
    jobs = [
        ("company_dim", company_dim(raw), ()),
        ("transaction_dim", transaction_dim(raw), ()),
        ("trip_fact", fact, partition_by),
    ]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for done in [pool.submit(write_version, df, paths[name], parts, source) for name, df, parts in jobs]:
            done.result()
    return stored_warehouse(spark, root, register, source)


def stored_warehouse(spark: SparkSession, root: str, register: bool = True, source: str = "") -> Warehouse | None:
    """The newest version of the three tables stored under ``root``; None if one is missing.

    With ``source``, only versions made from that state of the export count.
    """
    found = {name: complete_versions(spark, os.path.join(root, name), source) for name in TABLE_NAMES}
    if not all(found.values()):
        return None
    if register:
        for name in TABLE_NAMES:
            register_table(spark, name, found[name][-1])
    tables = {name: spark.read.parquet(versions[-1]) for name, versions in found.items()}
    return Warehouse(root, tables["company_dim"], tables["transaction_dim"], tables["trip_fact"])


def unresolved_keys(wh: Warehouse) -> DataFrame:
    """Fact keys missing from their dimension (empty for a sound warehouse).

    Only distinct keys are shuffled: the fact side is pre-aggregated.
    """
    missing_company = (
        wh.fact.select("company_id").distinct().join(wh.company, "company_id", "left_anti")
        .select(F.lit("company_id").alias("key"), F.col("company_id").alias("value"))
    )
    missing_txn = (
        wh.fact.select("transaction_id").distinct().join(wh.txn, "transaction_id", "left_anti")
        .select(F.lit("transaction_id").alias("key"), F.col("transaction_id").alias("value"))
    )
    return missing_company.unionByName(missing_txn)


def build_warehouse(spark: SparkSession, raw: DataFrame, root: str | None = None, verify: bool = True, source: str = "") -> DataFrame:
    """Whole batch load: write and register the warehouse, return the fact resolved to natural values.

    Without ``root`` nothing is written: the fact trips are returned in the
    same resolved layout, computed straight from the export.
    """
    if root is None:
        return fill_unknown_areas(parse_timestamps(raw.filter(has_fact_keys()))).select(*RESOLVED_COLUMNS)
    wh = write_warehouse(spark, raw, root, source=source)
    if verify:
        bad = unresolved_keys(wh).limit(1).collect()
        if bad:
            raise RuntimeError(f"fact key does not resolve: {bad[0]}")
    return wh.resolved()
