"""Inputs shared by the named reports: the trip tables under one folder, and the
session's shared storage root for anything a report writes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.cleaning import distinct_trips, fact_trips
from fleetlens.session import shared_root
from fleetlens.sources.catalog import hadoop_path
from fleetlens.sources.export import conform_raw
from fleetlens.sources.tables import read_table, table_path


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """The raw export table ``taxi_trips`` as the 23 typed raw columns."""
    return conform_raw(read_table(spark, root, "taxi_trips"))


def facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips (repeats kept) from the export table."""
    return fact_trips(raw_trips(spark, root))


def trips(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """Distinct trips (one per trip_id) from the export table."""
    return distinct_trips(raw_trips(spark, root), cols)


def storage_root(spark: SparkSession, root: str, table: str, *parts: str) -> str:
    """Where a report keeps what it derives from ``table`` in the folder ``root``.

    The place is the same in every session that names the same shared folder. It is
    named after one file of the table and kept as long as that file is there, so
    files can be added in any order, while a replaced table starts anew.
    """
    location = table_path(root, table)
    fs, path = hadoop_path(spark, location)
    files = sorted((str(s.getPath()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path) if not s.getPath().getName().startswith("_"))
    tags = [hashlib.sha1(repr(f).encode()).hexdigest()[:12] for f in files] or ["empty"]
    base = f"{shared_root(spark)}/fleetlens/tables/{hashlib.sha1(location.encode()).hexdigest()[:12]}"
    fs, path = hadoop_path(spark, base)
    known = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    tag = next((t for t in tags if t in known), tags[0])
    fs.mkdirs(hadoop_path(spark, f"{base}/{tag}")[1])
    return "/".join([base, tag, *parts])
