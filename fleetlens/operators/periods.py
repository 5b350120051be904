"""Lasting changes in demand: cut an area's year into periods of steady weekly pickups.

Spark counts pickups per area and week; what is left of an area is one row of weekly
counts, which a task cuts exactly by dynamic programming.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.demand import START

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package

#: Costs closer than this share of them are equal.
CLOSE = 1e-9


def steady_periods(counts: list[int], shortest: int = 4) -> list[int]:
    """First places of the periods that cut ``counts`` at least cost.

    The cost is the sum of squared distances from each period's mean, and a price for
    each cut that grows with the usual change from one week to the next. Among equal
    costs fewer periods win, then the earlier cut.
    """
    n = len(counts)
    sums = [0, *np.cumsum(np.array(counts, object))]
    squares = [0, *np.cumsum(np.array(counts, object) ** 2)]
    price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (2 * (n - 1))

    def spread(i: int, j: int) -> float:
        total = sums[j] - sums[i]
        return ((squares[j] - squares[i]) * (j - i) - total * total) / (j - i)

    # rest[k][i]: least spread of the places from i on in k periods
    rest = [[math.inf] * n + [0.0]]
    for k in range(1, n // shortest + 1):
        rest.append([min((spread(i, j) + rest[k - 1][j] for j in range(i + shortest, n + 1)), default=math.inf) for i in range(n)] + [math.inf])
    costs = [math.inf, *[rest[k][0] + (k - 1) * price for k in range(1, len(rest))]]
    limit = min(costs) * (1 + CLOSE)
    k = next(k for k, cost in enumerate(costs) if cost <= limit)
    starts, spent = [0], (k - 1) * price
    while k > 1:
        i = starts[-1]
        cut = next(j for j in range(i + shortest, n) if spent + spread(i, j) + rest[k - 1][j] <= limit * (1 + CLOSE))
        spent += spread(i, cut)
        starts.append(cut)
        k -= 1
    return starts


def area_demand_periods(fact: DataFrame, areas: DataFrame, first_week: dt.date = dt.date(2024, 1, 1), weeks: int = 52) -> DataFrame:
    """One row per area and period of steady weekly pickups; ``areas`` lists the areas as ``area_id``."""
    week = F.floor(F.datediff(F.to_date(START), F.lit(first_week)) / 7).cast("int").alias("week")
    counts = fact.select(F.col("pickup_community_area").alias("area_id"), week).where(F.col("week").between(0, weeks - 1))
    counts = counts.groupBy("area_id", "week").agg(F.count(F.lit(1)).alias("trips"))
    series = counts.groupBy("area_id").agg(F.collect_list("week").alias("week"), F.collect_list("trips").alias("trips"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for area, at, trips in frame.itertuples(index=False):
                year = np.zeros(weeks, np.int64)
                if at is not None:
                    year[at] = trips
                starts = steady_periods(year.tolist())
                for i, j in zip(starts, [*starts[1:], weeks]):
                    rows.append((area, first_week + dt.timedelta(weeks=i), j - i, float(year[i:j].mean())))
            yield pd.DataFrame(rows, columns=["pickup_community_area", "period_start", "weeks", "mean_trips"])

    found = areas.select("area_id").join(series, "area_id", "left")
    return found.mapInPandas(cut, "pickup_community_area int, period_start date, weeks int, mean_trips double")
