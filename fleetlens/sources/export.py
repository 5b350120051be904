"""The raw trip export: 23 positional columns, times still text.

The export is read with a fixed schema and its columns are named by position,
whatever its header says. Any other width is an error, because a shifted
column would silently put fares into tips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import RAW_COLUMNS, RAW_SCHEMA


def rename_by_position(df: DataFrame, names=RAW_COLUMNS) -> DataFrame:
    """Give the columns their canonical names by position; fail on a width mismatch."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"trip export has {len(df.columns)} columns, expected {len(names)}: {df.columns}"
        )
    return df.toDF(*names)


def conform_raw(df: DataFrame) -> DataFrame:
    """Name columns by position and give each its raw type.

    Columns already of the right type pass through unchanged (the cast is a
    no-op that Catalyst removes); text columns convert with ``try_cast`` so a
    bad number becomes null instead of failing the load.
    """
    df = rename_by_position(df)
    cols = []
    for field in RAW_SCHEMA.fields:
        have = df.schema[field.name].dataType
        c = F.col(field.name)
        if have != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_trip_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export (Parquet or CSV) as the 23 typed raw columns."""
    if fmt == "parquet":
        return conform_raw(spark.read.parquet(path))
    if fmt == "csv":
        return read_trips_csv(spark, path)
    raise ValueError(f"unsupported export format {fmt!r}")


def read_trips_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a CSV export with a header row whose text is ignored.

    By default every field is read as text and converted with ``try_cast``;
    no inference pass over the data is needed. ``infer=True`` lets Spark
    infer types first (an extra scan), as an option for unknown files.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if infer:
        reader = reader.option("inferSchema", True)
    return conform_raw(reader.csv(path))
