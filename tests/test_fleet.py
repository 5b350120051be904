"""Per-cab sequences against a plain pandas version, including day boundaries."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from fleetlens.operators import fleet
from fleetlens.operators.cleaning import distinct_trips
from tests.rows import raw_frame, trip

# Made-up cab histories: shifts that cross midnight, breaks of exactly four
# hours, ties in start time broken by trip id, a repeated row and a cab with
# a single trip.
ROWS = [
    trip("a1", "01/01/2024 10:00:00 PM", 1800, 3.0, 8, 32, 10.0, "Cash", "A", taxi="T1"),
    trip("a2", "01/01/2024 11:45:00 PM", 900, 2.0, 32, 8, 8.0, "Cash", "A", taxi="T1"),
    trip("a3", "01/02/2024 01:00:00 AM", 600, 1.0, 8, 76, 6.0, "Cash", "A", taxi="T1"),
    trip("a4", "01/02/2024 05:10:00 AM", 600, 1.0, 76, 8, 6.0, "Cash", "A", taxi="T1"),
    trip("a5", "01/02/2024 09:20:00 AM", 600, 1.0, 8, 8, 6.0, "Cash", "A", taxi="T1"),
    trip("a6", "01/05/2024 09:20:00 AM", None, 1.0, None, 8, 6.0, "Cash", "A", taxi="T1"),
    trip("a7", "01/05/2024 09:20:00 AM", 300, 1.0, 32, 8, 6.0, "Cash", "A", taxi="T1"),
    trip("a7", "01/05/2024 09:20:00 AM", 300, 1.0, 32, 8, 6.0, "Cash", "A", taxi="T1"),
    trip("b1", "01/03/2024 03:00:00 PM", 1200, 4.0, 28, 8, 12.0, "Card", "B", taxi="T2"),
    trip("b2", "01/03/2024 03:30:00 PM", 600, 4.0, 8, 28, 12.0, "Card", "B", taxi="T2"),
    trip("c1", "01/04/2024 03:30:00 PM", 600, 4.0, 8, 28, 12.0, "Card", "B", taxi="T3"),
    trip("n1", "01/04/2024 03:30:00 PM", 600, 4.0, 8, 28, 12.0, "Card", "B", taxi=None),
]


def _pandas_trips(trips):
    df = trips.toPandas()
    df = df[df.taxi_id.notna() & df.trip_start_timestamp.notna()].copy()
    df["finish"] = df.trip_start_timestamp + pd.to_timedelta(df.trip_seconds.fillna(0), unit="s")
    return df.sort_values(["taxi_id", "trip_start_timestamp", "trip_id"])




def test_shifts_match_plain_version(spark):
    trips = distinct_trips(raw_frame(spark, ROWS))
    df = _pandas_trips(trips)
    want = []
    for taxi, g in df.groupby("taxi_id"):
        shift = None
        prev_finish = None
        for r in g.itertuples():
            if prev_finish is None or r.trip_start_timestamp > prev_finish + dt.timedelta(hours=4):
                shift = [taxi, r.trip_start_timestamp, r.finish, 0, 0.0]
                want.append(shift)
            shift[2] = max(shift[2], r.finish)
            shift[3] += 1
            shift[4] += 0.0 if pd.isna(r.trip_total) else r.trip_total
            prev_finish = r.finish
    got = fleet.taxi_shifts(trips).collect()
    norm = lambda rows: sorted((r[0], pd.Timestamp(r[1]), pd.Timestamp(r[2]), r[3], round(r[4], 6)) for r in rows)
    assert norm(got) == norm(want)


def test_deadhead_matches_plain_version(spark):
    trips = distinct_trips(raw_frame(spark, ROWS))
    df = _pandas_trips(trips)
    moves = {}
    for _, g in df.groupby("taxi_id"):
        rows = list(g.itertuples())
        for prev, nxt in zip(rows, rows[1:]):
            gap = (nxt.trip_start_timestamp - prev.finish).total_seconds()
            if pd.notna(prev.dropoff_community_area) and pd.notna(nxt.pickup_community_area) and 0 <= gap <= 7200:
                key = (int(prev.dropoff_community_area), int(nxt.pickup_community_area))
                moves.setdefault(key, []).append(gap / 60)
    got = {(r.from_area, r.to_area): (r.moves, r.avg_gap_minutes) for r in fleet.deadhead_flows(trips).collect()}
    want = {k: (len(v), sum(v) / len(v)) for k, v in moves.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9


def test_previous_trip_crosses_empty_days(spark):
    trips = distinct_trips(raw_frame(spark, ROWS)).filter("taxi_id = 'T1'")
    base = trips.select("taxi_id", "trip_id", "trip_start_timestamp", fleet.finish_time().alias("finish"))
    rows = fleet.with_previous(base, "taxi_id", ["finish"]).collect()
    prev = {r.trip_id: (r.prev.finish if r.prev else None) for r in rows}
    assert prev["a1"] is None
    assert prev["a3"] == dt.datetime(2024, 1, 2, 0, 0)  # from the previous day's last trip
    assert prev["a6"] == dt.datetime(2024, 1, 2, 9, 30)  # three days earlier
    assert prev["a7"] == dt.datetime(2024, 1, 5, 9, 20)  # same start, earlier trip id


def _steps(df) -> str:
    return df._jdf.queryExecution().toString()


def test_shifts_and_moves_store_no_copy_of_the_trips(spark):
    trips = distinct_trips(raw_frame(spark, ROWS))
    for report in (fleet.taxi_shifts(trips), fleet.deadhead_flows(trips)):
        assert "trip_end_timestamp" in _steps(report)  # the plan goes back to the export


def test_shift_goes_on_over_days_without_a_break(spark):
    day = "01/{:02d}/2024 {} AM".format
    rows = [trip(f"x{d}{h}", day(d, f"{h:02d}:00:00"), 3 * 3600 + 1800, 1.0, 8, 8, 1.0, "Cash", "A", taxi="X") for d in (1, 2) for h in (1, 5, 9)]
    rows += [trip(f"y{d}", f"01/{d:02d}/2024 01:00:00 PM", 8 * 3600, 1.0, 8, 8, 1.0, "Cash", "A", taxi="X") for d in (1, 2)]
    shifts = fleet.taxi_shifts(distinct_trips(raw_frame(spark, rows))).collect()
    assert [(r.shift_start, r.shift_end, r.trips) for r in shifts] == [(dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 2, 21), 8)]
