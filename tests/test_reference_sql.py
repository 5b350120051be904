"""Each report against its DuckDB statement over the same sf0.01 tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from fleetlens.plans import loads, reports, streams
from fleetlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import rows_of, same_rows
from tests.conftest import data_dir

# Reports whose stated order is total (unique sort keys): compared row by row in order.
ORDERED = {
    "top_pickup_areas", "top_dropoff_areas", "peak_hotspots", "top_routes_by_volume", "daily_trips",
    "avg_fare_by_payment", "avg_fare_by_payment_per_trip", "fare_histogram", "fare_histogram_per_trip",
    "distance_histogram", "daily_moving_average", "demand_spike_days", "trips_by_hour", "trips_by_weekday",
    "peak_hours", "named_pickup_areas", "airport_trips_by_hour", "holiday_demand_uplift", "write_trips_by_month",
    "speed_by_hour", "quality_rule_summary", "top_congested_routes", "weekly_demand_trend",
}


def report(name):
    for module in (reports, loads, streams):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, tables, name):
    folder, duck = tables
    got = report(name)(spark, folder)
    want = duck.execute(REFERENCE_SQL[name]).fetchdf()
    assert list(got.columns) == list(want.columns)
    diff = same_rows(rows_of(got.toPandas()), rows_of(want), ordered=name in ORDERED)
    assert diff is None, diff
