"""Streams over API pages: any batches, stops and restarts give the result of one plain pass.

All responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.schema import PAGE_SCHEMA
from fleetlens.streaming import page_stream, trip_reports
from fleetlens.streaming.parts import finished, read_parts, write_part

DAY = dt.timedelta(days=1)


def made_up_pages(seed: int, n: int = 12) -> list[tuple]:
    """Responses in which trips come back with other areas and distances, some late, failed or repeated."""
    rng = random.Random(seed)
    starts = {f"t{i}": dt.datetime(2024, 5, 1) + dt.timedelta(minutes=15 * rng.randrange(96 * 20)) for i in range(60)}
    starts["future"] = dt.datetime(2025, 1, 1)
    pages = []
    for seq in range(n):
        fetched = dt.datetime(2024, 5, 2) + seq * 2 * DAY
        records = []
        for _ in range(25):
            trip = rng.choice([*starts, None])
            record = {"trip_id": trip, "pickup_community_area": str(rng.randint(1, 3)), "dropoff_community_area": rng.randint(1, 3), "trip_seconds": rng.choice(["600", 700, None]), "trip_miles": rng.choice(["0", "1.5", 7])}
            if trip:
                record["trip_start_timestamp"] = starts[trip].isoformat()
            if rng.random() < 0.1:
                del record["pickup_community_area"]
            records.append({k: v for k, v in record.items() if v is not None})
        text = json.dumps(records)
        status, text = rng.choice([(200, text)] * 6 + [(503, text), (200, text[:-5]), (200, text + "[]"), (200, " [] ")])
        pages.append((seq, seq // 4, fetched, rng.choice([0, 50]), 50, status, text))
    return pages


def plain_records(pages):
    """(page, place, record) of every good response."""
    for page in pages:
        try:
            records = json.loads(page[6]) if page[5] == 200 else []
        except ValueError:
            records = []
        yield from ((page, place, r) for place, r in enumerate(records, 1))


def number(value):
    return None if value is None else float(value)


def run_in_steps(spark, folder, pages, start, cuts):
    """Land pages file by file and run the stream after each group of files, one or all files to a batch."""
    for low, high, files in cuts:
        for page in pages[low:high]:
            spark.createDataFrame([page], PAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/land/{page[0]:04d}")
        start(page_stream.page_stream(spark, f"{folder}/land/*", files)).awaitTermination()


CUTS = [[(0, 12, None)], [(0, 3, 1), (3, 3, None), (3, 12, 4)]]


@pytest.mark.parametrize("cuts", CUTS)
def test_first_on_time_record_of_each_trip_counts(spark, tmp_path, cuts):
    pages = made_up_pages(1)
    run_in_steps(spark, tmp_path, pages, lambda s: trip_reports.start_hourly_pickups(page_stream.typed_records(s), page_stream.RECORD_ORDER, f"{tmp_path}/t", f"{tmp_path}/c"), cuts)
    first = {}
    for page, _, r in plain_records(pages):
        start = r.get("trip_start_timestamp")
        if "trip_id" in r and start and page[2] - dt.datetime.fromisoformat(start) <= 7 * DAY:
            area = r.get("pickup_community_area")
            first.setdefault(r["trip_id"], (dt.datetime.fromisoformat(start).replace(minute=0), area and int(area)))
    want = {cell: list(first.values()).count(cell) for cell in first.values()}
    got = {(r.window_start, r.pickup_community_area): r.trips for r in trip_reports.read_hourly_pickups(spark, f"{tmp_path}/t").collect()}
    assert got == want and len(got) > 20


@pytest.mark.parametrize("cuts", CUTS)
def test_corrected_trips_leave_their_old_route(spark, tmp_path, cuts):
    pages = made_up_pages(2)
    for upto in cuts:
        run_in_steps(spark, tmp_path, pages, lambda s: trip_reports.start_route_congestion(page_stream.typed_records(s), page_stream.RECORD_ORDER, f"{tmp_path}/t", f"{tmp_path}/c"), [upto])
        latest = {r["trip_id"]: r for _, _, r in plain_records(pages[: upto[1]]) if "trip_id" in r}
        routes = {}
        for r in latest.values():
            route = int(r.get("pickup_community_area", 0)), int(r.get("dropoff_community_area", 0))
            if route[0] != route[1]:
                seconds, miles = number(r.get("trip_seconds")), number(r.get("trip_miles"))
                routes.setdefault(route, []).append(seconds / miles if seconds and miles else None)
        got = {tuple(r[:2]): tuple(r[2:]) for r in trip_reports.read_route_congestion(spark, f"{tmp_path}/t").collect()}
        assert set(got) == set(routes)
        for route, paces in routes.items():
            known = [p for p in paces if p is not None]
            assert got[route][0] == len(paces)
            assert math.isclose(got[route][1], sum(known) / len(known), rel_tol=1e-12) if known else got[route][1] is None


@pytest.mark.parametrize("cuts", CUTS)
def test_each_page_is_typed_once(spark, tmp_path, cuts):
    pages = made_up_pages(3)
    run_in_steps(spark, tmp_path, pages, lambda s: page_stream.start_page_ingest(s, f"{tmp_path}/t", f"{tmp_path}/c"), cuts)
    first = {}
    for page, place, r in plain_records(pages):
        first.setdefault(page[1:4:2], page[0])
    want = {(page[1], page[3], place, page[0], r.get("trip_id")) for page, place, r in plain_records(pages) if first[page[1:4:2]] == page[0]}
    # An empty page counts as well: later answers for its place are repeats.
    empty = {}
    for page in pages:
        if page[5] == 200 and page[6].strip() == "[]":
            empty.setdefault(page[1:4:2], page[0])
    want = {w for w in want if empty.get((w[0], w[1]), math.inf) > w[3]}
    rows = page_stream.read_pages(spark, f"{tmp_path}/t").collect()
    assert {(r.load_id, r.page_offset, r.record_no, r.page_seq, r.trip_id) for r in rows} == want and len(rows) == len(want)
    failed = page_stream.read_failed_pages(spark, f"{tmp_path}/t").count()
    assert failed == sum(p[5] != 200 or not p[6].rstrip().endswith("]") or p[6].endswith("][]") for p in pages)


def test_state_of_old_trips_is_dropped(spark, tmp_path):
    """Trips of long ago leave the state; only those that can still get on-time records stay."""
    one = lambda seq, fetched, trip, start: (seq, seq, fetched, 0, 50, 200, json.dumps([{"trip_id": trip, "trip_start_timestamp": start.isoformat()}]))
    pages = [one(i, dt.datetime(2024, 5, 1) + 30 * i * DAY, f"t{i}", dt.datetime(2024, 5, 1) + 30 * i * DAY) for i in range(6)]
    seen = []

    def start(stream):
        query = trip_reports.start_hourly_pickups(page_stream.typed_records(stream), page_stream.RECORD_ORDER, f"{tmp_path}/t", f"{tmp_path}/c")
        query.awaitTermination()
        seen.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        return query

    run_in_steps(spark, tmp_path, pages, start, [(0, 6, 1)])
    assert trip_reports.read_hourly_pickups(spark, f"{tmp_path}/t").count() == 6
    assert seen[-1] <= 2


def test_slow_hours_against_past_pace(spark, tmp_path):
    record = lambda trip, start, seconds, area=8: {"trip_id": trip, "trip_start_timestamp": start, "trip_seconds": seconds, "trip_miles": 2, "pickup_community_area": area}
    page = (0, 0, dt.datetime(2024, 5, 2), 0, 50, 200, json.dumps([
        record("a", "2024-05-01T10:15:00", 1000), record("b", "2024-05-01T10:30:00", 800), record("b", "2024-05-01T10:30:00", 1),
        record("c", "2024-05-01T11:00:00", 500), record("d", "2024-05-01T10:00:00", 9000, 9), record("e", "2024-04-01T10:00:00", 9000), record("f", "2024-05-01T10:00:00", None),
    ]))
    run_in_steps(spark, tmp_path, [page], lambda s: trip_reports.start_area_pace(page_stream.typed_records(s), page_stream.RECORD_ORDER, f"{tmp_path}/t", f"{tmp_path}/c"), [(0, 1, None)])
    past = spark.createDataFrame([(dt.datetime(2023, 1, 1, h), 400, 2.0, 8) for h in (10, 11)], "trip_start_timestamp timestamp_ntz, trip_seconds int, trip_miles double, pickup_community_area int")
    got = trip_reports.slow_hours(spark, f"{tmp_path}/t", trip_reports.usual_pace(past)).collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2024, 5, 1, 10), 8, 2, 450.0, 200.0)]


def test_folded_parts_read_like_all_parts(spark, tmp_path):
    table, total = str(tmp_path / "t"), lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v"))
    for n in range(7):
        write_part(spark.createDataFrame([(n % 2, n)], "k long, v long"), table, n, total, every=3)
    write_part(spark.createDataFrame([(0, 6)], "k long, v long"), table, 6, total, every=3)  # run again
    assert finished(spark, table, "whole") == [2, 5]
    read = lambda before=None: {r.k: r.v for r in total(read_parts(spark, table, "k long, v long", before)).collect()}
    assert read() == {0: 12, 1: 9} and read(5) == {0: 6, 1: 4} and read(0) == {}
