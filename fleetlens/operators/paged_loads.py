"""Whole loads from the recorded responses of the paged trip API.

A load asks for one page after another until a page is not full. Requests fail and
are sent again, pages can be answered twice, and a page may never arrive. Only loads
whose pages follow one another without a gap count; of their records, the one
delivered last is the current row of its trip.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import API_TRIP_COLUMNS
from fleetlens.sources.catalog import write_version
from fleetlens.sources.feed import allow_repeated_keys, page_records, typed_fields

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package


@dataclass
class PagedLoad:
    """The stored tables of a paged load."""

    trips: DataFrame  # one current row per trip
    rejects: DataFrame  # failed and cut-off responses, text unchanged
    incomplete: DataFrame  # loads with a gap, and the first offset that is missing


def follow_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pages that follow one another from offset 0, each with the offset after it.

    Takes rows ordered by load and offset, and keeps no more than the place reached.
    """
    load, due = None, 0
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if row.load_id != load:
                load, due = row.load_id, 0
            if row.page_offset == due:
                last = row.n_records < row.page_limit
                due = None if last else due + row.page_limit
                found.append((load, row.page_seq, row.page_offset + row.page_limit, last))
        yield pd.DataFrame(found, columns=["load_id", "page_seq", "next_offset", "last"])


def load_pages(spark: SparkSession, pages: DataFrame, folder: str) -> PagedLoad:
    """Store the trips of all complete loads under ``folder``, and apart from them what could not be used."""
    answers = allow_repeated_keys(pages).withColumn("records", F.when(F.col("status") == 200, page_records(F.col("response"))))
    answers = answers.withColumns({"n_records": F.array_size("records").cast("long"), "rejected": F.col("records").isNull()}).drop("records")
    stored = spark.read.schema(answers.schema).parquet(write_version(answers, f"{folder}/responses", ("rejected",)))

    good = stored.where("not rejected")
    counted = good.groupBy("load_id", "page_offset").agg(F.max_by(F.struct("page_seq", "page_limit", "n_records"), "page_seq").alias("p"))
    ordered = counted.select("load_id", "page_offset", "p.*").repartition("load_id").sortWithinPartitions("load_id", "page_offset")
    schema = "load_id long, page_seq long, next_offset long, last boolean"
    reached = spark.read.schema(schema).parquet(write_version(ordered.mapInPandas(follow_pages, schema), f"{folder}/runs"))
    loads = reached.groupBy("load_id").agg(F.max("last").alias("complete"), F.max("next_offset").alias("missing_offset"))
    gaps = stored.select("load_id").distinct().join(loads, "load_id", "left").where("complete is null or not complete")
    gaps = gaps.select("load_id", F.coalesce("missing_offset", F.lit(0)).alias("missing_offset"))

    used = reached.join(loads.where("complete"), "load_id", "left_semi").select("page_seq")
    records = good.join(used, "page_seq", "left_semi").select("load_id", "page_seq", F.posexplode(page_records(F.col("response"))).alias("place", "record"))
    typed = records.select("load_id", "page_seq", "place", *typed_fields("record")).where("trip_id is not null")
    columns = ["load_id", "page_seq", *[c for c in API_TRIP_COLUMNS if c != "trip_id"]]
    latest = typed.groupBy("trip_id").agg(F.max_by(F.struct(*columns), F.struct("page_seq", "place")).alias("r")).select("trip_id", "r.*")
    return PagedLoad(
        trips=spark.read.schema(latest.schema).parquet(write_version(latest, f"{folder}/trips")),
        rejects=stored.where("rejected").select("page_seq", "load_id", "page_offset", "status", "response"),
        incomplete=spark.read.parquet(write_version(gaps, f"{folder}/incomplete")),
    )
