"""Paged loads, correction histories and overlapping trips against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetlens.operators.fleet import overlapping_taxi_trips
from fleetlens.operators.paged_loads import load_pages
from fleetlens.operators.versions import trip_version_history
from fleetlens.plans import loads, reports
from fleetlens.plans.context import trips
from fleetlens.sources.feed import parse_feed_records
from fleetlens.sources.tables import read_table

NOON = dt.datetime(2024, 5, 1, 12)


def test_only_whole_loads_count(spark, tmp_path):
    # Responses made up for the test: two records a page.
    def page(*records):
        return json.dumps([{"trip_id": t, "fare": fare} for t, fare in records])

    answers = [
        (1, 1, 0, 200, page(("a", "1.0"), ("b", "2.0"))),
        (2, 1, 2, 503, '{"error": true}'),
        (3, 1, 2, 200, page(("b", "3.0"), ("c", "4.0"))),
        (4, 1, 4, 200, " [] "),
        (5, 2, 0, 200, page(("a", "9.0"), ("d", "9.0"))),  # its second page never arrives
        (6, 2, 4, 200, page(("e", "9.0"))),
        (7, 3, 0, 200, page(("a", "5.0"), ("a", "6.0"))),
        (8, 3, 2, 200, page(("f", "7.0")) + " x"),
        (9, 3, 2, 200, page(("f", None))),
        (10, 3, 1, 200, page(("g", "7.0"))),  # at an offset the load never reaches
        (11, 4, 0, 200, '[{"trip_id": "h"}, 5]'),
        (12, 4, 0, 200, None),
    ]
    pages = spark.createDataFrame(
        [(seq, load, offset, 2, status, text) for seq, load, offset, status, text in answers],
        "page_seq long, load_id long, page_offset long, page_limit long, status int, response string",
    )
    loaded = load_pages(spark, pages, str(tmp_path))
    assert {tuple(r) for r in loaded.trips.select("trip_id", "page_seq", "fare").collect()} == {
        ("a", 7, 6.0), ("b", 3, 3.0), ("c", 3, 4.0), ("f", 9, None)
    }
    assert {r.page_seq for r in loaded.rejects.collect()} == {2, 8, 11, 12}
    assert {tuple(r) for r in loaded.incomplete.collect()} == {(2, 2), (4, 0)}


def test_recorded_loads(spark, sf001):
    """The whole table: the same trips and deliveries as a plain reading of the responses."""
    good, loads_seen = {}, {}
    for r in sorted(read_table(spark, sf001, "api_pages").collect(), key=lambda r: r.page_seq):
        try:
            records = json.loads(r.response) if r.status == 200 else None
        except (TypeError, ValueError):
            continue
        if isinstance(records, list) and all(isinstance(x, dict) for x in records):
            good[r.load_id, r.page_offset] = (r.page_seq, r.page_limit, records)
            loads_seen[r.load_id] = True
    current = {}
    for load in loads_seen:
        run, offset = [], 0
        while page := good.get((load, offset)):
            run.append(page)
            offset += page[1]
            if len(page[2]) < page[1]:
                for seq, _, records in run:
                    for place, record in enumerate(records):
                        key = record.get("trip_id")
                        if key is not None and (seq, place) > current.get(key, (-1, -1))[:2]:
                            current[key] = (seq, place, record.get("fare"))
                break
    found = {r.trip_id: (r.page_seq, r.fare) for r in loads.load_paged_api(spark, sf001).collect()}
    assert found and found == {k: (seq, None if fare is None else float(fare)) for k, (seq, _, fare) in current.items()}


def test_version_history(spark, sf001):
    records = parse_feed_records(read_table(spark, sf001, "trip_feed"))
    columns = sorted(c for c in records.columns if c not in ("feed_seq", "fetched_at", "trip_id"))
    expected, last = [], {}
    for r in sorted(records.where("trip_id is not null").collect(), key=lambda r: (r.fetched_at, r.feed_seq)):
        version = last.get(r.trip_id)
        changed = [c for c in columns if version and r[c] != version["row"][c]]
        if version and not changed:
            version["deliveries"] += 1
            continue
        new = {"row": r, "no": version["no"] + 1 if version else 1, "changed": changed, "deliveries": 1, "to": None}
        if version:
            version["to"] = r.fetched_at
        last[r.trip_id] = new
        expected.append(new)
    want = {(v["row"].trip_id, v["no"], v["row"].feed_seq, v["to"], v["deliveries"], tuple(v["changed"])) for v in expected}
    history = loads.trip_version_history(spark, sf001).collect()
    assert {(r.trip_id, r.version_no, r.feed_seq, r.valid_to, r.deliveries, tuple(r.changed_columns)) for r in history} == want
    assert len(history) == len(want) and any(r.version_no > 1 for r in history)


def test_a_return_to_old_values_is_a_version(spark):
    bodies = [{"trip_id": "a", "tips": tips} for tips in ("1", "2", "2.0", "1")]
    feed = spark.createDataFrame([(i, NOON, 0, json.dumps(b)) for i, b in enumerate(bodies)], "feed_seq long, fetched_at timestamp, page_offset long, body string")
    rows = trip_version_history(parse_feed_records(feed)).orderBy("version_no").collect()
    assert [(r.feed_seq, r.deliveries, r.changed_columns) for r in rows] == [(0, 1, []), (1, 2, ["tips"]), (3, 1, ["tips"])]


def conflicts(rows):
    cabs = {}
    for r in rows:
        if None not in (r.taxi_id, r.trip_start_timestamp, r.trip_seconds):
            cabs.setdefault(r.taxi_id, []).append((r.trip_start_timestamp, r.trip_start_timestamp + dt.timedelta(seconds=r.trip_seconds), r.trip_id))
    out = {}
    for own in cabs.values():
        for s, e, name in own:
            n = sum((min(e, f) - max(s, t)).total_seconds() > 900 for t, f, other in own if other != name)
            if n:
                out[name] = n
    return out


def test_overlapping_trips(spark, sf001):
    rows = trips(spark, sf001, ["taxi_id", "trip_start_timestamp", "trip_seconds"]).collect()
    found = {r.trip_id: r.conflicts for r in reports.overlapping_taxi_trips(spark, sf001).collect()}
    assert found and found == conflicts(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_overlaps_of_one_busy_cab(spark, seed):
    import random

    draw = random.Random(seed)
    made = [(str(i), "cab", NOON + dt.timedelta(minutes=15 * draw.randrange(60)), draw.choice([0, 900, 901, 1800, 4000, 90_000])) for i in range(300)]
    df = spark.createDataFrame(made, "trip_id string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_seconds int")
    assert {r.trip_id: r.conflicts for r in overlapping_taxi_trips(df).collect()} == conflicts(df.collect())


def test_overlaps_store_no_copy_of_the_trips(spark, sf001):
    report = reports.overlapping_taxi_trips(spark, sf001)
    assert "taxi_trips.parquet" in "".join(report.inputFiles())  # the plan goes back to the export
