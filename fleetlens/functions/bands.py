"""Band labels for histograms: ordered (label, upper edge, edge included) rules.

The first matching band wins. A value that matches no band, including null,
falls into the final catch-all band, which is how the trip reports place a
missing fare or distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fare bands in dollars: (label, lower bound, lower included, upper bound, upper included).
FARE_BANDS = (
    ("<$5", None, False, 5.0, False),
    ("$5-$10", 5.0, True, 10.0, True),
    ("$10-$20", 10.0, False, 20.0, True),
    ("$20-$50", 20.0, False, 50.0, True),
)
FARE_OTHER = ">$50"

# Distance bands in miles, same layout.
DISTANCE_BANDS = (
    ("<1 mile", None, False, 1.0, False),
    ("1-5 miles", 1.0, True, 5.0, True),
    ("5-10 miles", 5.0, False, 10.0, True),
)
DISTANCE_OTHER = ">10 miles"


def _in_band(c: Column, lo, lo_incl, hi, hi_incl) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if lo_incl else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if hi_incl else (c < hi))
    return cond


def band_label(col: Column | str, bands, other: str, null_label: str | None = None) -> Column:
    """CASE chain over ``bands``; unmatched values (and null) get ``other``.

    ``null_label`` gives nulls their own band instead of the catch-all.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for label, lo, lo_incl, hi, hi_incl in bands:
        cond = _in_band(c, lo, lo_incl, hi, hi_incl)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))
