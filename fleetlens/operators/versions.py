"""The correction history of trips: what was known when, and what each correction changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.feed_merge import STORE_COLUMNS
from fleetlens.schema import API_TRIP_COLUMNS


def trip_version_history(records: DataFrame) -> DataFrame:
    """One row per version of a trip, from its typed feed records.

    A record opens a version if it differs in any trip column from the one before
    it; other records are re-sends of the running version. All windows share one
    sort per trip id, whose deliveries are few.
    """
    order = Window.partitionBy("trip_id").orderBy("fetched_at", "feed_seq")
    compared = sorted(c for c in API_TRIP_COLUMNS if c != "trip_id")
    numbered = records.where("trip_id is not null").withColumns(
        {"place": F.row_number().over(order), "before": F.lag(F.struct(*compared)).over(order)}
    )
    changes = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]))
    changed = F.when(F.col("place") == 1, F.array().cast("array<string>")).otherwise(changes)
    total = F.count(F.lit(1)).over(Window.partitionBy("trip_id"))
    opened = numbered.withColumns({"changed_columns": changed, "total": total}).where((F.col("place") == 1) | (F.size("changed_columns") > 0))
    return opened.select(
        "trip_id",
        F.row_number().over(order).cast("long").alias("version_no"),
        "feed_seq",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        (F.coalesce(F.lead("place").over(order), F.col("total") + 1) - F.col("place")).cast("long").alias("deliveries"),
        "changed_columns",
        *STORE_COLUMNS,
    )
