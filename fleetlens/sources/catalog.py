"""Parquet sink and catalog registration of warehouse tables."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by=()) -> str:
    """Replace the Parquet data set at ``path`` with ``df``.

    The write is one Spark job; its output is committed only when every task
    succeeds, so a lost executor makes Spark retry tasks, never leaves half a
    table behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Drop and re-create an external Parquet table ``name`` over ``path``.

    Dropping an external table leaves its files in place.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source="parquet")


def scan_table(spark: SparkSession, name: str, limit: int | None = None) -> DataFrame:
    """Read a registered table whole, or its first ``limit`` rows as a preview."""
    df = spark.table(name)
    return df.limit(limit) if limit is not None else df


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path itself, as Spark's own readers see them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_version(df: DataFrame, path: str, partition_by=(), source: str = "") -> str:
    """Write ``df`` as the new version of the table kept under ``path``; return the version's folder.

    Versions lie side by side, so frames that still read an older one stay
    valid, and a failed write leaves the current version as it was. Old versions
    are for the owner of the folder to remove. ``source`` names the state of the
    input that the version holds (see ``input_state``).
    """
    folder = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (source and f"-{source}")
    return write_parquet(df, folder, partition_by)


def input_state(spark: SparkSession, path: str) -> str:
    """A short hash of all files under ``path``: it changes when one is added, replaced or removed.

    Take it before the table is read. A file that arrives in between is then part of
    a later state only, so what was stored under this one is made anew.
    """
    fs, p = hadoop_path(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath()), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


def complete_versions(spark: SparkSession, path: str, source: str = "") -> list[str]:
    """Folders of all complete versions under ``path``, oldest first; with ``source``, only those made from it."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    done = [n for n in names if n.startswith("version-") and n.endswith(source and f"-{source}") and fs.exists(hadoop_path(spark, f"{path}/{n}/_SUCCESS")[1])]
    return [f"{path}/{n}" for n in sorted(done)]
