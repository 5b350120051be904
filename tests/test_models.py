"""Model reports checked by held-out accuracy against simple baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import network
from fleetlens.plans.context import facts, trips


def _band(m):
    return F.when(m < 1, "a").when(m <= 5, "b").when(m <= 10, "c").otherwise("d")


def test_flow_rank_matches_dense_solve(spark, sf0001):
    fact = facts(spark, sf0001)
    got = {r.community_area: r.flow_rank for r in network.area_flow_rank(fact).collect()}
    nodes = sorted(got)
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in network.flow_edges(fact).collect():
        m[idx[r.src], idx[r.dst]] += r.w
    out = m.sum(1, keepdims=True)
    t = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    g = 0.15 / n + 0.85 * t
    a = g.T - np.eye(n)
    a[-1, :] = 1
    b = np.zeros(n)
    b[-1] = 1
    x = np.linalg.solve(a, b)
    assert max(abs(got[k] - x[idx[k]]) for k in nodes) < 1e-9
