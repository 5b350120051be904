"""Company reports on small tables made up for the tests."""

from __future__ import annotations

from fleetlens.operators.companies import top_earning_taxis_per_company


def test_equal_revenues_rank_by_cab(spark):
    """0.1 + 0.2 equals 0.3 in money, though not as floating-point numbers."""
    rows = [("Blue", "b", 0.1), ("Blue", "b", 0.2), ("BLUE ", "a", 0.3), ("Blue", "c", None), ("Blue", "d", 5.0), (None, "e", 9.0)]
    trips = spark.createDataFrame(rows, "company string, taxi_id string, trip_total double")
    top = top_earning_taxis_per_company(trips, k=3).orderBy("taxi_rank").collect()
    assert [(r.taxi_rank, r.taxi_id, r.revenue, r.trips) for r in top] == [(1, "d", 5.0, 1), (2, "a", 0.3, 1), (3, "b", 0.3, 2)]
