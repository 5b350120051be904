"""Score trips by how unlike all others they are, with isolation trees.

A tree splits a few trips by random limits on random columns until each is alone. An
odd trip is alone after few splits. The trees are small and fitted on a bounded
sample; every trip is scored by them in its own task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package

#: Amounts that are compared, each on a logarithmic scale.
AMOUNTS = ("trip_seconds", "trip_miles", "fare", "tips", "tolls", "extras")
#: Amounts that usually grow with one another, so that their ratio tells more than either.
RATIOS = (("trip_seconds", "trip_miles"), ("fare", "trip_miles"), ("fare", "trip_seconds"))


def features(amounts: pd.DataFrame, middle: np.ndarray | None = None) -> np.ndarray:
    """One row of numbers per trip; what is null becomes the ``middle`` of the column."""
    values = amounts[list(AMOUNTS)].to_numpy(float)
    logs = np.sign(values) * np.log1p(np.abs(values))
    at = {name: i for i, name in enumerate(AMOUNTS)}
    rows = np.column_stack([logs, *[logs[:, at[a]] - logs[:, at[b]] for a, b in RATIOS]])
    return rows if middle is None else np.where(np.isfinite(rows), rows, middle)


def usual_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean number of splits that part one of ``n`` like trips from the others."""
    n = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 1.0)


@dataclass
class IsolationTrees:
    """Trees as arrays over their nodes; the children of node i are 2i + 1 and 2i + 2."""

    middle: np.ndarray
    column: np.ndarray
    limit: np.ndarray
    depth: np.ndarray  # splits up to a leaf, and those its trips would still need; -1 where a split follows
    sample: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationTrees:
        rng = np.random.default_rng(seed)
        middle = np.array([np.median(c[np.isfinite(c)]) if np.isfinite(c).any() else 0.0 for c in rows.T])
        rows = np.where(np.isfinite(rows), rows, middle)
        sample = min(sample, len(rows))
        levels = max(int(np.ceil(np.log2(max(sample, 2)))), 1) + 2
        size = 2 ** (levels + 1) - 1
        column, limit, depth = np.zeros((trees, size), np.int16), np.zeros((trees, size)), np.full((trees, size), -1.0)
        for tree in range(trees):
            waiting = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
            while waiting:
                node, level, part = waiting.pop()
                low, high = (part.min(0), part.max(0)) if len(part) else (0, 0)
                open_columns = np.flatnonzero(np.greater(high, low))
                if level == levels or not len(open_columns):
                    depth[tree, node] = level + (usual_depth(len(part)) if len(part) > 1 else 0)
                    continue
                c = rng.choice(open_columns)
                column[tree, node], limit[tree, node] = c, rng.uniform(low[c], high[c])
                left = part[:, c] <= limit[tree, node]
                waiting += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(middle, column, limit, depth, sample)

    def score(self, amounts: pd.DataFrame) -> np.ndarray:
        """From 0 to 1; more unlike the others is higher."""
        rows = features(amounts, self.middle)
        total = np.zeros(len(rows))
        for column, limit, depth in zip(self.column, self.limit, self.depth):
            node = np.zeros(len(rows), np.int64)
            going = np.arange(len(rows))
            while len(going):
                going = going[depth[node[going]] < 0]
                at = node[going]
                node[going] = 2 * at + 1 + (rows[going, column[at]] > limit[at])
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / usual_depth(self.sample))


def trip_anomaly_scores(trips: DataFrame, max_sample: int = 20_000, trees: int = 100, tree_sample: int = 256, seed: int = 7) -> DataFrame:
    """Distinct trips with their ``anomaly_score``; ids have no part in it, nulls count as usual values.

    The trees are fitted on at most ``max_sample`` trips, picked by a hash of their
    values.
    """
    picked = trips.select(*AMOUNTS).orderBy(F.xxhash64(*AMOUNTS)).limit(max_sample).toPandas()
    columns = ["trip_id", "trip_seconds", "trip_miles", "fare"]
    if not len(picked):
        return trips.select(*columns, F.lit(0.0).alias("anomaly_score"))
    model = trips.sparkSession.sparkContext.broadcast(IsolationTrees.fit(features(picked), trees, tree_sample, seed))

    @F.pandas_udf("double")
    def score(amounts: pd.DataFrame) -> pd.Series:
        return pd.Series(model.value.score(amounts))

    return trips.select(*columns, score(F.struct(*AMOUNTS)).alias("anomaly_score"))
