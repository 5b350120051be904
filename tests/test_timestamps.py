"""Trip-time parsing and formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.timestamps import format_trip_time, parse_trip_time

CASES = [
    ("01/07/2024 12:00:00 AM", dt.datetime(2024, 1, 7, 0, 0)),
    ("01/07/2024 12:00:00 PM", dt.datetime(2024, 1, 7, 12, 0)),
    ("12/31/2024 11:59:59 PM", dt.datetime(2024, 12, 31, 23, 59, 59)),
    ("03/10/2024 02:30:00 AM", dt.datetime(2024, 3, 10, 2, 30)),  # inside the spring-forward gap
    ("2024-03-05T14:15:00.000", dt.datetime(2024, 3, 5, 14, 15)),
    ("2024-03-05T14:15:00", dt.datetime(2024, 3, 5, 14, 15)),
    ("2024-03-05T14:15:00.5", dt.datetime(2024, 3, 5, 14, 15, 0, 500000)),
    ("", None),
    ("N/A", None),
    ("02/30/2024 01:00:00 PM", None),  # impossible date
    ("13/01/2024 01:00:00 PM", None),
    ("01/07/2024 13:00:00 PM", None),  # hour outside 01-12
    ("01/07/2024 00:00:00 AM", None),
    ("1/7/2024 1:00:00 PM", None),  # unpadded text is not the export format
    ("2024-02-30T10:00:00.000", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_shapes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
        got = [r.t for r in df.select(parse_trip_time("s").alias("t")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [want for _, want in CASES]


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/10/2024 02:30:00 AM",)], "s string")
        row = df.select(parse_trip_time("s").alias("t"), F.hour(parse_trip_time("s")).alias("h")).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert row.t == dt.datetime(2024, 3, 10, 2, 30)
    assert row.h == 2


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_format_round_trip(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_round_trip(spark)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def check_round_trip(spark):
    texts = [s for s, want in CASES if want is not None and "/" in s]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    back = df.select(format_trip_time(parse_trip_time("s")).alias("f")).collect()
    assert [r.f for r in back] == texts
    again = df.select(parse_trip_time(format_trip_time(parse_trip_time("s"))).alias("t"), parse_trip_time("s").alias("u"))
    assert all(r.t == r.u for r in again.collect())
