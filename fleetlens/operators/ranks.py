"""Exact order statistics of a large column without sorting it in one place.

``value_at_rank`` finds the k-th smallest value by narrowing a bracket:
``percentile_approx`` (a mergeable sketch with bounded rank error) proposes
bounds just below and above the wanted rank, one counting pass confirms how
many values fall below and inside them, and only the values inside are kept.
Each round shrinks the candidates by a factor of about accuracy / 4, so after
one or two rounds the few remaining values are sorted to read off the exact
answer. Every pass is a distributed aggregate; no task ever holds more than
``final_rows`` values.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
FINAL_ROWS = 50_000


def nearest_rank(q: float, n: int) -> int:
    """1-based nearest-rank position ceil(q * n) (at least 1)."""
    return max(1, math.ceil(q * n - 1e-9))


def value_at_rank(values: DataFrame, col: str, rank: int, final_rows: int = FINAL_ROWS):
    """The ``rank``-th smallest (1-based) non-null value of ``col``; None if out of range."""
    cand = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    m = cand.count()
    if rank < 1 or rank > m:
        return None
    k = rank
    while m > final_rows:
        eps = 1.0 / ACCURACY
        q = k / m
        qs = [max(q - 2 * eps, 0.0), min(q + 2 * eps, 1.0)]
        lo, hi = cand.agg(F.percentile_approx("v", qs, ACCURACY)).first()[0]
        row = cand.agg(
            F.count_if(F.col("v") < lo).alias("below"),
            F.count_if(F.col("v").between(lo, hi)).alias("inside"),
        ).first()
        below, inside = row["below"], row["inside"]
        if not (below < k <= below + inside):
            # The sketch missed (only possible with heavy ties): widen to the safe side.
            if k <= below:
                cand, m = cand.filter(F.col("v") < lo), below
            else:
                cand, m, k = cand.filter(F.col("v") > hi), m - below - inside, k - below - inside
            continue
        if lo == hi:
            return lo
        if inside == m:  # many equal values: take out the lowest one, so that every pass gets on
            low = cand.filter(F.col("v") == lo).count()
            if k <= low:
                return lo
            cand, m, k = cand.filter(F.col("v") > lo), m - low, k - low
            continue
        cand, m, k = cand.filter(F.col("v").between(lo, hi)), inside, k - below
    return cand.orderBy("v").offset(k - 1).limit(1).first()["v"]


def quantiles_nearest_rank(values: DataFrame, col: str, qs) -> dict:
    """Exact nearest-rank quantiles {q: value} of a column (None on empty input).

    The input is persisted while the few counting passes run, then released.
    """
    kept = values.select(col).filter(F.col(col).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = kept.count()
        return {q: (value_at_rank(kept, col, nearest_rank(q, n)) if n else None) for q in qs}
    finally:
        kept.unpersist()
