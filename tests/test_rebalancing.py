"""The rebalancing plan: exact transport solver and balanced moves per hour."""

from __future__ import annotations

import numpy as np

from fleetlens.operators.rebalancing import haversine_miles, min_cost_transport
from fleetlens.sources.tables import read_table


def _brute(s, d, c):
    """Cheapest integer shipment of min(sum s, sum d) units by exhaustive search."""
    m, n = c.shape
    total = min(sum(s), sum(d))
    best = [None]

    def rec(i, j, s, d, shipped, cost):
        if i == m:
            if shipped == total and (best[0] is None or cost < best[0]):
                best[0] = cost
            return
        if j == n:
            rec(i + 1, 0, s, d, shipped, cost)
            return
        for q in range(0, min(s[i], d[j]) + 1):
            s2, d2 = list(s), list(d)
            s2[i] -= q
            d2[j] -= q
            rec(i, j + 1, s2, d2, shipped + q, cost + q * c[i][j])

    rec(0, 0, list(s), list(d), 0, 0.0)
    return best[0]


def test_solver_is_optimal_on_small_problems():
    rng = np.random.default_rng(1)
    for _ in range(200):
        m, n = rng.integers(1, 4), rng.integers(1, 4)
        s, d = rng.integers(0, 4, m), rng.integers(0, 4, n)
        c = rng.uniform(0, 10, (m, n)).round(2)
        f = min_cost_transport(s, d, c)
        assert abs(f.sum() - min(s.sum(), d.sum())) < 1e-6
        assert (f.sum(1) <= s + 1e-9).all() and (f.sum(0) <= d + 1e-9).all() and (f >= -1e-12).all()
        assert abs((f * c).sum() - _brute(s, d, c)) < 1e-6


def test_haversine_known_distance():
    # One degree of latitude is about 69.1 miles.
    assert abs(haversine_miles(44.0, -91.0, 45.0, -91.0) - 69.09) < 0.05
