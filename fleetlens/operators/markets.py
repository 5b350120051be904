"""Areas that trade most trips with each other, grouped into markets.

Spark counts the trips between each pair of areas. Only those counts, one row per pair,
go to the task that groups the areas by modularity: the share of trips that stay within
a market, less what would stay if trips ended anywhere.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package


def group_by_modularity(flows: np.ndarray) -> np.ndarray:
    """A market number for each area, so that no merger and no move of one area raises modularity.

    ``flows`` holds the trips between areas as a symmetric matrix of whole numbers.
    Gains are compared as whole numbers too, so each step is a real gain and the search ends.
    """
    flows = flows.astype(object)
    total, trade = flows.sum(), flows.sum(1)
    market = np.arange(len(flows))
    while True:
        members = (np.unique(market)[:, None] == market).astype(int).astype(object)
        between, sums = members @ flows @ members.T, members @ trade
        gains = between * total - np.outer(sums, sums)
        np.fill_diagonal(gains, -1)
        a, b = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[a, b] > 0:
            market[members[b] == 1] = market[members[a] == 1][0]
            continue
        moved = False
        for area in range(len(flows)):
            # Trips with each market, less the expected ones; the last, empty market stands for a new one.
            names = np.unique(market)
            others = (names[:, None] == market) & (np.arange(len(flows)) != area)
            pull = [flows[area][m].sum() * total - trade[area] * trade[m].sum() for m in others] + [0]
            best = int(np.argmax(pull))
            if pull[best] > pull[int(np.searchsorted(names, market[area]))]:
                market[area] = [*names, next(i for i in range(len(flows) + 1) if i not in names)][best]
                moved = True
        if not moved:
            return market


def taxi_market_areas(trips: DataFrame) -> DataFrame:
    """Each area with trips to others, its market (named by the least area in it) and the modularity of the whole.

    ``trips`` holds distinct trips; those within one area or with an unknown one don't count.
    """
    ends = [F.col(c).cast("int") for c in ("pickup_community_area", "dropoff_community_area")]
    pairs = trips.where(ends[0] != ends[1]).groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).agg(F.count(F.lit(1)).alias("trips"))

    def group(pairs: pd.DataFrame) -> pd.DataFrame:
        areas = np.unique(pairs[["a", "b"]].to_numpy())
        flows = np.zeros((len(areas), len(areas)), np.int64)
        flows[np.searchsorted(areas, pairs.a), np.searchsorted(areas, pairs.b)] = pairs.trips
        flows += flows.T
        market = group_by_modularity(flows)
        total, value, least = int(flows.sum()), 0.0, np.empty(len(areas), np.int64)
        for name in np.unique(market):
            inside = market == name
            value += int(flows[np.ix_(inside, inside)].sum()) / total - (int(flows[inside].sum()) / total) ** 2
            least[inside] = areas[inside].min()
        return pd.DataFrame({"community_area": areas, "market_area": least, "modularity": value})

    return pairs.groupBy().applyInPandas(group, "community_area int, market_area int, modularity double")
