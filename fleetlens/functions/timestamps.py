"""Parse and format trip times as wall-clock (zone-less) timestamps.

Trip times arrive as text in two shapes: month-first twelve-hour text
(``03/10/2024 02:30:00 AM``) and ISO text (``2024-03-10T02:30:00.000``).
Both are read as wall-clock time: the result is ``TIMESTAMP_NTZ`` and never
depends on the session time zone, so times inside a daylight-saving gap keep
their clock reading. Anything else (blank, ``N/A``, impossible dates,
unpadded fields) becomes null; nothing raises, with or without ANSI mode.

How: the text gets an explicit ``+0000`` offset and is parsed by Spark's
strict datetime formatter (``try_to_timestamp``), which yields the instant
whose UTC reading is the wall-clock time; shifting that instant's epoch
microseconds onto the zone-less epoch gives the NTZ value. Two built-in
calls per shape, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes, as Spark datetime patterns (with the appended offset).
US_PATTERN = "MM/dd/yyyy hh:mm:ss a Z"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS] Z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_trip_time(col: Column | str) -> Column:
    """Text in either trip-time shape -> TIMESTAMP_NTZ, else null.

    Already typed timestamp columns should not go through this; use
    ``ensure_trip_time`` when the input type is not known in advance.
    """
    s = F.col(col) if isinstance(col, str) else col
    utc_text = F.concat(s, F.lit(" +0000"))
    instant = F.coalesce(
        F.try_to_timestamp(utc_text, F.lit(US_PATTERN)),
        F.try_to_timestamp(utc_text, F.lit(ISO_PATTERN)),
    )
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def ensure_trip_time(df, name: str) -> Column:
    """Parse ``name`` if it is text; pass typed timestamps through as NTZ."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_trip_time(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.col(name).cast(T.TimestampNTZType())
    raise TypeError(f"column {name} has type {dtype.simpleString()}, expected text or timestamp")


def format_trip_time(col: Column | str) -> Column:
    """TIMESTAMP_NTZ -> 'MM/dd/yyyy hh:mm:ss a' text (null stays null).

    Built from the fields of the wall-clock time: ``date_format`` would move it
    through the session's time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    two = lambda value: F.lpad(value.cast("string"), 2, "0")
    date = [two(F.month(c)), F.lit("/"), two(F.dayofmonth(c)), F.lit("/"), F.lpad(F.year(c).cast("string"), 4, "0")]
    time = [two((F.hour(c) + 11) % 12 + 1), F.lit(":"), two(F.minute(c)), F.lit(":"), two(F.second(c))]
    return F.concat(*date, F.lit(" "), *time, F.when(F.hour(c) < 12, " AM").otherwise(" PM"))
