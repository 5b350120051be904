"""Cleaning: typed times, identifier removal, area filling, and the two trip grains.

Two grains recur across the reports:

* **fact trips** - every export row, repeats kept, whose company and five
  payment-profile values are all present. These are exactly the rows that
  resolve both warehouse keys, so reports over them equal reports over the
  stored fact table. Deriving them is a filter and a projection: no shuffle.
* **distinct trips** - one row per ``trip_id``. Repeated ids are exact copies,
  so any copy stands for the trip. This needs one shuffle on ``trip_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timestamps import ensure_trip_time, format_trip_time
from fleetlens.schema import FACT_REQUIRED, IDENTIFIERS, OUTSIDE_AREA, RAW_COLUMNS, TIME_COLUMNS

AREA_COLUMNS = ("pickup_community_area", "dropoff_community_area")


def drop_identifiers(df: DataFrame, cols=IDENTIFIERS) -> DataFrame:
    """Remove trip and cab ids and both census tracts."""
    return df.drop(*cols)


def parse_timestamps(df: DataFrame, cols=TIME_COLUMNS) -> DataFrame:
    """Replace text start and end times with wall-clock TIMESTAMP_NTZ values."""
    return df.withColumns({c: ensure_trip_time(df, c) for c in cols})


def format_timestamps(df: DataFrame) -> DataFrame:
    """Add display text for the start and end times ('MM/dd/yyyy hh:mm:ss a')."""
    return df.withColumns(
        {
            "formatted_timestamp": format_trip_time("trip_start_timestamp"),
            "formatted_end_timestamp": format_trip_time("trip_end_timestamp"),
        }
    )


def fill_unknown_areas(df: DataFrame, value: int | str = OUTSIDE_AREA, cols=AREA_COLUMNS) -> DataFrame:
    """Read a missing community area as ``value``: 0 ("outside the city") by default.

    A text ``value`` (for example ``"Outside the city"``) turns the area
    columns into text labels for reports, with known areas as their number.
    """
    if isinstance(value, str):
        return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in cols})
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)).cast("int") for c in cols})


def clean_raw_trips(raw: DataFrame) -> DataFrame:
    """Typed trips without identifier columns; every row kept, areas left as given."""
    return parse_timestamps(drop_identifiers(raw))


def has_fact_keys(cols=FACT_REQUIRED):
    """Predicate: the trip resolves both its company and its payment profile."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def fact_trips(raw: DataFrame, fill_areas: bool = True) -> DataFrame:
    """Export rows that make the fact table, repeats kept, with parsed times.

    The null checks push into the Parquet scan. Null areas become 0 unless
    ``fill_areas`` is false.
    """
    df = parse_timestamps(raw.filter(has_fact_keys()))
    return fill_unknown_areas(df) if fill_areas else df


def distinct_rows(raw: DataFrame) -> DataFrame:
    """The distinct rows of trips, copies of a trip being brought together first.

    A task then holds the trips of its own part only, whose size Spark chooses,
    and not all those of a large file while it looks for copies among them.
    """
    return raw.repartition("trip_id").distinct()


def distinct_trips(raw: DataFrame, cols=None) -> DataFrame:
    """One row per trip_id (copies collapse), with parsed times.

    Rows sharing a trip_id are exact copies, so a plain ``distinct`` over the
    carried columns keeps one row per trip. Pass ``cols`` to carry only the
    columns a report needs; the shuffle then moves only those.
    """
    keep = list(RAW_COLUMNS) if cols is None else ["trip_id", *[c for c in cols if c != "trip_id"]]
    deduped = distinct_rows(raw.select(*keep))
    present = [c for c in TIME_COLUMNS if c in keep]
    return parse_timestamps(deduped, present)


def dedupe_raw_trips(raw: DataFrame) -> DataFrame:
    """One row per trip_id with all 23 columns as given and the number of copies.

    Rows sharing a trip_id are exact copies, so grouping by the whole row
    gives one group per trip. Copies are brought together first, as in ``distinct_rows``.
    """
    cols = list(RAW_COLUMNS)
    return raw.repartition("trip_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")
