"""Data quality: record rules, quarantine, rule summaries and fare outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timestamps import parse_trip_time
from fleetlens.operators.ordering import sort_small
from fleetlens.operators.ranks import quantiles_nearest_rank
from fleetlens.sources.catalog import write_version

# Rule names, in the order they are checked.
RULES = (
    "start_missing",
    "start_unparseable",
    "end_unparseable",
    "end_before_start",
    "duration_mismatch",
    "negative_money",
    "total_mismatch",
    "area_unknown",
    "tract_area_mismatch",
)


# Raw columns the record rules read.
RULE_INPUT_COLUMNS = (
    "trip_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
)


def rule_checks(trips: DataFrame, areas: DataFrame, tracts: DataFrame) -> DataFrame:
    """Distinct raw trips with an array ``broken_rules`` naming every rule each breaks.

    ``trips`` needs at least ``RULE_INPUT_COLUMNS``; its columns are returned
    as given, followed by ``broken_rules``.

    The area and tract lookups are small reference files: Spark broadcasts
    them by their size statistics (and would shuffle larger ones), so the
    trips are tagged without a shuffle.
    """
    area_ids = areas.select(F.col("area_id").cast("int").alias("known_area")).distinct()
    tract_map = tracts.select("tract_id", F.col("area_id").cast("int").alias("tract_area"))

    def tag_area(df, side):
        a = area_ids.select(F.col("known_area").alias(f"_{side}_known"))
        return df.join(a, df[f"{side}_community_area"] == a[f"_{side}_known"], "left")

    def tag_tract(df, side):
        t = tract_map.select(F.col("tract_id").alias(f"_{side}_tract"), F.col("tract_area").alias(f"_{side}_tract_area"))
        return df.join(t, df[f"{side}_census_tract"] == t[f"_{side}_tract"], "left")

    df = trips.withColumns(
        {"_start": parse_trip_time("trip_start_timestamp"), "_end": parse_trip_time("trip_end_timestamp")}
    )
    for side in ("pickup", "dropoff"):
        df = tag_tract(tag_area(df, side), side)

    start_raw, end_raw = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    s, e = F.col("_start"), F.col("_end")
    elapsed = F.timestamp_diff("SECOND", s, e)
    money = [F.col(c) for c in ("fare", "tips", "tolls", "extras")]
    negative = money[0] < 0
    for m in money[1:]:
        negative = negative | (m < 0)
    total_gap = F.abs(F.col("trip_total") - F.col("fare") - F.col("tips") - F.col("tolls") - F.col("extras"))

    def area_bad(side):
        a = F.col(f"{side}_community_area")
        return a.isNotNull() & F.col(f"_{side}_known").isNull()

    def tract_bad(side):
        t, a = F.col(f"{side}_census_tract"), F.col(f"{side}_community_area")
        ta = F.col(f"_{side}_tract_area")
        return t.isNotNull() & (F.col(f"_{side}_tract").isNull() | a.isNull() | (ta != a))

    checks = {
        "start_missing": start_raw.isNull(),
        "start_unparseable": start_raw.isNotNull() & s.isNull(),
        "end_unparseable": end_raw.isNotNull() & e.isNull(),
        "end_before_start": e < s,
        "duration_mismatch": F.abs(elapsed - F.col("trip_seconds")) > 900,
        "negative_money": negative,
        "total_mismatch": total_gap > 0.01,
        "area_unknown": area_bad("pickup") | area_bad("dropoff"),
        "tract_area_mismatch": tract_bad("pickup") | tract_bad("dropoff"),
    }
    flags = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES])
    return df.withColumn("broken_rules", F.filter(flags, lambda x: x.isNotNull())).select(
        *trips.columns, "broken_rules"
    )


def validate_raw_trips(checked: DataFrame) -> DataFrame:
    """One row per (trip_id, broken rule)."""
    return checked.select("trip_id", F.explode("broken_rules").alias("rule"))


def quarantine_trips(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store trips by whether they break a rule; return the failing ones, with their rule names, and the others unchanged."""
    sorted_out = checked.withColumn("quarantined", F.size("broken_rules") > 0)
    folder = write_version(sorted_out, path, ("quarantined",))
    stored = checked.sparkSession.read.schema(sorted_out.schema).parquet(folder)
    return stored.where("quarantined").drop("quarantined"), stored.where("not quarantined").drop("quarantined", "broken_rules")


def quality_rule_summary(violations: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct trips breaking each rule and their share of all distinct trips."""
    total = trips.agg(F.count_distinct("trip_id")).scalar()
    return (
        violations.groupBy("rule")
        .agg(F.count_distinct("trip_id").alias("violations"))
        .withColumn("share", F.col("violations") / total)
        .transform(sort_small, "rule")
    )


def fare_per_mile_outliers(trips: DataFrame, min_miles: float = 0.5, fence: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies beyond ``fence`` interquartile ranges of the quartiles.

    Quartiles are exact nearest-rank values over all eligible trips, found by
    bracketed counting passes rather than one global sort.
    """
    eligible = trips.filter(F.col("fare").isNotNull() & (F.col("trip_miles") >= min_miles)).withColumn(
        "fare_per_mile", F.col("fare") / F.col("trip_miles")
    )
    q = quantiles_nearest_rank(eligible, "fare_per_mile", (0.25, 0.75))
    if q[0.25] is None:
        return eligible.limit(0).select("trip_id", "fare", "trip_miles", "fare_per_mile", "company", "payment_type")
    iqr = q[0.75] - q[0.25]
    lo, hi = q[0.25] - fence * iqr, q[0.75] + fence * iqr
    return eligible.filter((F.col("fare_per_mile") < lo) | (F.col("fare_per_mile") > hi)).select(
        "trip_id", "fare", "trip_miles", "fare_per_mile", "company", "payment_type"
    )
