"""Text keys that merge spelling variants of companies and payment types.

Company names arrive with stray blanks, doubled blanks, no-break spaces, mixed
case, trailing periods and two Unicode forms of the same accented letter. The
company key folds all of these: NFKC form, lower case, every run of white
space collapsed to one space, ends trimmed, trailing periods removed.

Spark SQL has no Unicode normalisation function, so the key is computed by a
vectorised pandas UDF. Callers should apply it to *distinct* company texts
(after a partial aggregation), never row by row over the trip table: the
number of spellings is tiny next to the number of trips.
"""

from __future__ import annotations

import sys

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def company_key_text(name: str | None) -> str | None:
    """Plain-Python company key of one name (also used by tests)."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).lower()
    text = _SPACE_RUN.sub(" ", text).strip()
    return text.rstrip(".")


@F.pandas_udf(T.StringType())
def _company_key_udf(names: pd.Series) -> pd.Series:
    return names.map(company_key_text, na_action="ignore")


def company_key(col: Column | str) -> Column:
    """Normalised company key column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return _company_key_udf(c)


def payment_key(col: Column | str) -> Column:
    """Payment type trimmed and lower-cased, so 'CASH' and 'Cash' agree."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def _ship_with_job() -> None:
    """Pickle this module's task-side functions by value.

    Tasks then run them without the package installed on the executors.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_job()
