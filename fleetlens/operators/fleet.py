"""Fleet use per cab: daily utilisation, working shifts, empty repositioning moves.

Shifts and repositioning moves need each trip's predecessor in the same cab's
ordered trip sequence. Ordering a cab's whole history in one window would put
a hot cab (or a placeholder id shared by many rows) into a single task, so
the sequence is cut into pieces instead: one day of one cab each. Within a piece
a window does the work. What passes from piece to piece is carried by a few rows
of each, which are bounded by the calendar, so every trip is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.demand import START, hour_of

ORDER = [START, "trip_id"]


def finish_time() -> Column:
    """Start plus trip_seconds, a null duration counting as zero."""
    return F.timestamp_add("SECOND", F.coalesce(F.col("trip_seconds"), F.lit(0)), F.col(START))


def with_previous(
    df: DataFrame, entity: str, carry, order=ORDER, prev: str = "prev"
) -> DataFrame:
    """Add struct column ``prev``: the ``carry`` columns of the entity's previous row.

    Rows are ordered by ``order`` (its first column a timestamp) within each
    entity; the first row of an entity gets null. Skew-safe: see module notes.
    The output keeps the piece column ``_piece`` and a ``_first`` flag marking
    each piece's first row.
    """
    within = Window.partitionBy(entity, "_piece").orderBy(*order)
    before = F.lag(F.struct(*carry))
    d = df.withColumn("_piece", F.date_trunc("day", order[0])).withColumns(
        {
            prev: before.over(within),
            "_first": F.row_number().over(within) == 1,
            "_last": F.lead(F.lit(1)).over(within).isNull(),
        }
    )
    # Among the first and last rows of all pieces, a first row follows the last one of the piece before.
    edges = d.where("_first or _last").withColumn(prev, before.over(Window.partitionBy(entity).orderBy(*order)))
    return d.where("not _first").union(edges.where("_first")).drop("_last")


def taxi_daily_utilization(trips: DataFrame) -> DataFrame:
    """Per (cab, start date): trips, seconds with a passenger, miles and revenue."""
    return (
        trips.filter(F.col("taxi_id").isNotNull() & F.col(START).isNotNull())
        .groupBy("taxi_id", F.to_date(START).alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("trip_seconds"), F.lit(0)).cast("bigint").alias("busy_seconds"),
            F.coalesce(F.sum("trip_miles"), F.lit(0.0)).alias("miles"),
            F.coalesce(F.sum("trip_total"), F.lit(0.0)).alias("revenue"),
        )
    )


def active_taxis_by_hour(trips: DataFrame) -> DataFrame:
    """Trips and exact distinct cabs per (start date, clock hour)."""
    return (
        trips.filter(F.col(START).isNotNull())
        .groupBy(F.to_date(START).alias("trip_date"), hour_of().alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("taxi_id").alias("active_taxis"))
    )


def taxi_shifts(trips: DataFrame, max_break_hours: float = 4.0) -> DataFrame:
    """Split each cab's trips into shifts separated by breaks over ``max_break_hours``.

    A trip opens a shift if it is the cab's first or starts more than the
    break after the previous trip's finish. The trips of a cab's day are summed up
    in runs without such a break; a day's first run goes on with the shift of the
    day before unless there is a break between them.
    """
    brk = F.lit(int(max_break_hours * 3600))
    base = trips.filter(F.col("taxi_id").isNotNull() & F.col(START).isNotNull()).select(
        "taxi_id", "trip_id", START, "trip_total", finish_time().alias("finish"), F.to_date(START).alias("day")
    )
    within = Window.partitionBy("taxi_id", "day").orderBy(*ORDER)
    opens = F.col(START) > F.timestamp_add("SECOND", brk, F.lag("finish").over(within))
    day_end = F.when(F.lead("finish").over(within).isNull(), F.col("finish"))
    marked = base.withColumns({"opens": F.coalesce(opens.cast("int"), F.lit(0)), "day_end": day_end})
    runs = (
        marked.withColumn("run", F.sum("opens").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("taxi_id", "day", "run")
        .agg(
            F.min(START).alias("start"),
            F.max("finish").alias("finish"),
            F.max("day_end").alias("day_end"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_total").alias("revenue"),
        )
    )
    in_order = Window.partitionBy("taxi_id").orderBy("day", "run")
    before = F.lag("day_end").over(in_order)
    opens = (F.col("run") > 0) | before.isNull() | (F.col("start") > F.timestamp_add("SECOND", brk, before))
    named = runs.withColumn("opened", F.when(opens, F.col("start"))).withColumn(
        "shift_start", F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return named.groupBy("taxi_id", "shift_start").agg(
        F.max("finish").alias("shift_end"),
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def deadhead_flows(trips: DataFrame, max_gap_hours: float = 2.0) -> DataFrame:
    """Empty moves from a cab's drop-off area to its next pickup area, per area pair.

    A move needs both areas present and a gap between the previous finish and
    the next start of 0 to ``max_gap_hours`` inclusive.
    """
    base = trips.filter(F.col("taxi_id").isNotNull() & F.col(START).isNotNull()).select(
        "taxi_id", "trip_id", START, "pickup_community_area", "dropoff_community_area", finish_time().alias("finish")
    )
    seq = with_previous(base, "taxi_id", ["finish", "dropoff_community_area"])
    gap = F.timestamp_diff("SECOND", F.col("prev.finish"), F.col(START))
    moves = seq.select(
        F.col("prev.dropoff_community_area").alias("from_area"),
        F.col("pickup_community_area").alias("to_area"),
        gap.alias("gap"),
    ).filter(
        F.col("from_area").isNotNull()
        & F.col("to_area").isNotNull()
        & F.col("gap").between(0, int(max_gap_hours * 3600))
    )
    return moves.groupBy("from_area", "to_area").agg(
        F.count(F.lit(1)).alias("moves"), (F.avg("gap") / 60.0).alias("avg_gap_minutes")
    )


def overlapping_taxi_trips(trips: DataFrame, slack_seconds: int = 900) -> DataFrame:
    """Trips that ran at the same time as other trips of their cab for more than ``slack_seconds``.

    No pairs are formed. Of the cab's trips that start before this one ends, all
    conflict with it but those that had ended when it started (both ends taken
    ``slack_seconds`` early), so two running counts give each trip's conflicts.
    The counts run within a cab's days and are carried from day to day. A trip goes
    to the days of its start and its end, mostly one, and is counted up there.
    """
    timed = trips.where(F.col("taxi_id").isNotNull() & F.col(START).isNotNull() & (F.col("trip_seconds") > slack_seconds))
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(START))
    names = ["trip_id", "taxi_id", START, "trip_seconds"]
    kept = timed.select(*names, second.alias("from"), (second + F.col("trip_seconds") - slack_seconds).alias("to"))
    day = lambda at: F.floor(at / 86400)
    points = F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("starts")), F.struct(F.col("to").alias("at"), F.lit(0).alias("starts")))

    earlier = Window.partitionBy("taxi_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = kept.select("taxi_id", F.explode(points).alias("p")).groupBy("taxi_id", day(F.col("p.at")).alias("day"))
    totals = totals.agg(F.sum("p.starts").alias("s"), F.sum(1 - F.col("p.starts")).alias("e"))
    days = totals.select("taxi_id", "day", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("s"), F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("e"))

    laid = kept.withColumn("day", F.explode(F.array_distinct(F.array(day(F.col("from")), day(F.col("to")))))).repartition("taxi_id", "day")
    events = laid.select(*names, "day", F.explode(F.filter(points, lambda p: day(p["at"]) == F.col("day"))).alias("p")).select(*names, "day", "p.*")
    within = Window.partitionBy("taxi_id", "day").orderBy("at")
    started = F.coalesce(F.sum("starts").over(within.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = F.sum(1 - F.col("starts")).over(within.rangeBetween(Window.unboundedPreceding, 0))
    counted = events.withColumns({"started": started, "ended": ended}).join(days, ["taxi_id", "day"])
    part = F.when(F.col("starts") == 0, F.col("s") + F.col("started")).otherwise(-F.col("e") - F.col("ended"))
    # Most trips are complete within their day: those without a conflict go no further.
    parts = counted.groupBy("day", *names).agg(F.sum(part).alias("part"), F.count(F.lit(1)).alias("ends")).where("ends = 1 or part > 1")
    return parts.groupBy(*names).agg((F.sum("part") - 1).alias("conflicts")).where("conflicts > 0")
