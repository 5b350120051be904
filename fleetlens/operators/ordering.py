"""Ordering of small report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Totally order a result whose size is bounded by a fixed domain.

    For outputs keyed by hours, days, bands, areas or area pairs, a single
    partition sort gives the same order as ``orderBy`` without the sampling
    job that range partitioning needs; the work before it stays parallel.
    Use ``orderBy`` for anything that grows with the data.
    """
    return df.repartition(1).sortWithinPartitions(*order)
