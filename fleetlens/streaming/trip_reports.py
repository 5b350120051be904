"""Reports over streamed trips in which one version of each trip counts.

They take typed records from any stream (the feed or the API's pages) and the columns
``order`` that say which of a trip's records came first. Each keeps its progress in a
checkpoint and its sums in parts (see ``parts``), so it goes on where it stopped, and
the result does not depend on how records fall into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import OUTSIDE_AREA
from fleetlens.streaming.parts import read_parts, run_stream, write_part
from fleetlens.streaming.versions import clock_micros, version_changes

HOUR = 3_600_000_000
#: A record is on time if it was fetched no later than this after its trip started.
LATENESS = 7 * 24 * HOUR
ROUTE = ["pickup_community_area", "dropoff_community_area"]
CELL = ["hour", "pickup_community_area"]


def clock_time(micros: Column) -> Column:
    """The clock time of so many microseconds since 1970."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def on_time(records: DataFrame) -> DataFrame:
    """The records that are on time, with the ``hour`` of their start and the last moment ``until`` which others can be."""
    start = clock_micros(F.col("trip_start_timestamp"))
    timed = records.withColumns({"hour": F.floor(start / HOUR) * HOUR, "until": start + LATENESS})
    return timed.where(clock_micros(F.col("fetched_at")) <= F.col("until"))


class Sums:
    """Trips, and their total pace where it is known, by some whole-number columns.

    Paces are added up as exact decimals, so a trip that leaves a sum leaves no trace.
    """

    def __init__(self, table: str, keys: list[str]):
        self.table, self.keys = table, keys
        self.schema = ", ".join([*[f"{k} long" for k in keys], "trips long, paced long, pace decimal(38,18)"])

    def total(self, rows: DataFrame) -> DataFrame:
        pace = F.sum("pace").cast("decimal(38,18)").alias("pace")
        return rows.groupBy(*self.keys).agg(F.sum("trips").alias("trips"), F.sum("paced").alias("paced"), pace)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add signed changes; trips without a duration or a distance have no pace."""
        known = F.col("trip_seconds").isNotNull() & (F.col("trip_miles") != 0)
        pace = F.when(known, F.try_divide("trip_seconds", "trip_miles") * F.col("sign")).otherwise(0)
        rows = changes.select(*self.keys, F.col("sign").cast("long").alias("trips"), F.when(known, F.col("sign")).otherwise(0).cast("long").alias("paced"), pace.cast("decimal(38,18)").alias("pace"))
        write_part(self.total(rows), self.table, batch_id, self.total)

    def read(self, spark: SparkSession) -> DataFrame:
        """All sums with trips so far, and the mean pace."""
        mean = F.when(F.col("paced") > 0, F.col("pace").cast("double") / F.col("paced"))
        return self.total(read_parts(spark, self.table, self.schema)).where("trips > 0").withColumn("pace", mean)

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool) -> StreamingQuery:
        return run_stream(changes.writeStream.foreachBatch(self.add), checkpoint, available_now)


# --- pickups per hour and area -------------------------------------------------------------


def start_hourly_pickups(records: DataFrame, order: list[str], table: str, checkpoint: str, available_now: bool = True, delay: str = "7 days") -> StreamingQuery:
    """Count trips per start hour and pickup area, by the first on-time record of each trip.

    A trip's state goes once the stream is ``delay`` past the moment when its records
    can no longer be on time. A start in the future makes no other record late.
    """
    values = [*CELL, "trip_seconds", "trip_miles"]
    changes = version_changes(on_time(records), "trip_id", order, values, until="until", delay=delay)
    return Sums(table, CELL).start(changes, checkpoint, available_now)


def read_hourly_pickups(spark: SparkSession, table: str) -> DataFrame:
    """Trips per start hour and pickup area so far; an unknown area is a group of its own."""
    cells = Sums(table, CELL).read(spark)
    return cells.select(clock_time(F.col("hour")).alias("window_start"), F.col("pickup_community_area").cast("int"), "trips")


# --- unusually slow hours ------------------------------------------------------------------


def start_area_pace(records: DataFrame, order: list[str], table: str, checkpoint: str, available_now: bool = True, delay: str = "7 days") -> StreamingQuery:
    """Add up the pace of trips per start hour and pickup area, by the first on-time record of each trip.

    Trips whose record lacks an area, a duration or a positive distance don't count.
    """
    changes = version_changes(on_time(records), "trip_id", order, [*CELL, "trip_seconds", "trip_miles"], until="until", delay=delay)
    paced = changes.where("pickup_community_area is not null and trip_seconds is not null and trip_miles > 0")
    return Sums(table, CELL).start(paced, checkpoint, available_now)


def usual_pace(trips: DataFrame) -> DataFrame:
    """Mean seconds per mile of past trips per pickup area and hour of day."""
    past = trips.where("trip_start_timestamp is not null and trip_seconds is not null and trip_miles > 0")
    hour = F.hour("trip_start_timestamp").alias("hour_of_day")
    return past.groupBy("pickup_community_area", hour).agg(F.avg(F.col("trip_seconds") / F.col("trip_miles")).alias("usual_pace"))


def slow_hours(spark: SparkSession, table: str, usual: DataFrame, factor: float = 1.5) -> DataFrame:
    """Hours in which the streamed trips of an area took more than ``factor`` times as long per mile as usual."""
    found = Sums(table, CELL).read(spark).withColumn("window_start", clock_time(F.col("hour")))
    found = found.withColumns({"hour_of_day": F.hour("window_start"), "pickup_community_area": F.col("pickup_community_area").cast("int")})
    slow = found.join(usual, ["pickup_community_area", "hour_of_day"]).where(F.col("pace") > factor * F.col("usual_pace"))
    return slow.select("window_start", "pickup_community_area", "trips", "pace", "usual_pace")


# --- route congestion ----------------------------------------------------------------------


def start_route_congestion(records: DataFrame, order: list[str], table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep trips and pace of each route current while later records correct earlier ones.

    A corrected trip is taken out of the sums of its old route and added to its new one.
    Corrections can come at any time, so the state of a trip stays.
    """
    areas = {c: F.coalesce(F.col(c), F.lit(OUTSIDE_AREA)) for c in ROUTE}
    changes = version_changes(records.withColumns(areas), "trip_id", order, [*ROUTE, "trip_seconds", "trip_miles"], latest=True)
    return Sums(table, ROUTE).start(changes.where("pickup_community_area != dropoff_community_area"), checkpoint, available_now)


def read_route_congestion(spark: SparkSession, table: str) -> DataFrame:
    """Trips and mean seconds per mile of each route with trips, as of the last batch."""
    return Sums(table, ROUTE).read(spark).select(*[F.col(c).cast("int") for c in ROUTE], "trips", F.col("pace").alias("avg_duration_per_mile"))
