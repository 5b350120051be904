"""Small raw-export tables built in tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetlens.schema import RAW_COLUMNS, RAW_SCHEMA

US = "%m/%d/%Y %I:%M:%S %p"


def raw_row(**kw):
    """A 23-column raw export row; unspecified columns are null."""
    row = {c: None for c in RAW_COLUMNS}
    row.update(kw)
    return tuple(row[c] for c in RAW_COLUMNS)


def trip(trip_id, start, seconds, miles, pickup, dropoff, fare, payment, company, taxi="X1", tips=0.0, tolls=0.0, extras=0.0):
    """A raw row whose end time is start + seconds, both as month-first text."""
    end = None
    start_text = None
    if start is not None:
        t0 = dt.datetime.strptime(start, US)
        start_text = start
        if seconds is not None:
            end = (t0 + dt.timedelta(seconds=seconds)).strftime(US)
    total = None
    if None not in (fare, tips, tolls, extras):
        total = fare + tips + tolls + extras
    return raw_row(
        trip_id=trip_id,
        taxi_id=taxi,
        trip_start_timestamp=start_text,
        trip_end_timestamp=end,
        trip_seconds=seconds,
        trip_miles=miles,
        pickup_community_area=pickup,
        dropoff_community_area=dropoff,
        fare=fare,
        tips=tips,
        tolls=tolls,
        extras=extras,
        trip_total=total,
        payment_type=payment,
        company=company,
    )


# Eleven edge-case trips: band edges, the daylight-saving gap, zero miles,
# null keys and the ends of the default date range.
EDGE_TRIPS = [
    trip("1", "01/07/2024 12:00:00 AM", 600, 1.0, 76, 8, 5.00, "Cash", "A"),
    trip("2", "01/07/2024 12:00:00 PM", 1200, 5.0, 76, 8, 10.00, "Cash", "A"),
    trip("3", "01/08/2024 08:59:59 PM", 300, 0.0, 76, 8, 10.00, "Cash", "B"),
    trip("4", "01/08/2024 09:00:00 PM", 59, 10.5, 8, 32, 20.00, "Card", "B"),
    trip("5", "01/10/2024 05:00:00 PM", 60, 10.5, 8, 32, 50.00, "Card", "B"),
    trip("6", "03/10/2024 02:30:00 AM", 3601, 0.5, None, 8, 50.25, "Card", "A"),
    trip("7", "04/11/2024 11:59:59 PM", 3600, 0.5, None, None, 4.75, "Cash", "A"),
    trip("8", "04/12/2024 12:00:00 AM", 900, 10.0, 32, 32, 20.00, "Card", "A"),
    trip("9", None, None, None, 8, 76, 7.00, "Cash", "A"),
    trip("10", "01/07/2024 01:00:00 PM", 500, 2.0, 76, 8, None, "Cash", "A"),
    trip("11", "01/07/2024 02:00:00 PM", 500, 2.0, 76, 8, 5.00, "Cash", None),
]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
