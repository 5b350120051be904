"""The responses of the paged trip API as a stream of typed records.

Responses land as Parquet files and are read as a file stream, any number of pages at
a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import API_TRIP_COLUMNS, PAGE_SCHEMA
from fleetlens.sources.feed import allow_repeated_keys, page_records, typed_fields
from fleetlens.streaming.parts import read_parts, run_stream, write_part

#: Which of two records came first.
RECORD_ORDER = ["page_seq", "record_no"]
PAGE_COLUMNS = ("load_id", "page_offset", "record_no", "page_seq", "fetched_at")


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of API responses from the Parquet files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def good_records() -> Column:
    """The records of a good response; null for failed and cut-off ones."""
    return F.when(F.col("status") == 200, page_records(F.col("response")))


def typed_records(pages: DataFrame) -> DataFrame:
    """One typed row per record of a good response, with its place in the page from 1."""
    each = allow_repeated_keys(pages).select("load_id", "page_offset", "page_seq", "fetched_at", F.posexplode(good_records()).alias("place", "record"))
    numbered = each.withColumn("record_no", F.col("place") + 1)
    return numbered.select(*PAGE_COLUMNS, *typed_fields("record")).select(*PAGE_COLUMNS, *API_TRIP_COLUMNS)


def start_page_ingest(pages: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the typed records of each page to a stored table, from its first good response only.

    Failed and cut-off responses are stored apart, with their text unchanged.
    """
    spark = pages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        good = allow_repeated_keys(batch).withColumn("good", good_records().isNotNull())
        first = good.where("good").groupBy("load_id", "page_offset").agg(F.min("page_seq").alias("page_seq"))
        known = read_parts(spark, f"{folder}/pages", first.schema, batch_id)
        same_page = [F.col(f"f.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("load_id", "page_offset")]
        write_part(first.alias("f").join(known.alias("k"), same_page, "left_anti"), f"{folder}/pages", batch_id, lambda rows: rows)
        new = spark.read.schema(first.schema).parquet(f"{folder}/pages/part-{batch_id:09d}")
        write_part(typed_records(batch.join(new.select("page_seq"), "page_seq", "left_semi")), f"{folder}/records", batch_id)
        write_part(good.where("not good").drop("good"), f"{folder}/rejects", batch_id)

    return run_stream(pages.writeStream.foreachBatch(write), checkpoint, available_now)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All typed records so far."""
    return read_parts(spark, f"{folder}/records", typed_records(spark.createDataFrame([], PAGE_SCHEMA)).schema)


def read_failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The responses that held no records, as they came."""
    return read_parts(spark, f"{folder}/rejects", PAGE_SCHEMA)
