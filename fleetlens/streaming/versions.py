"""Streams in which one version of each trip counts, whatever the batches hold.

The API delivers a trip many times. ``version_changes`` keeps the version that counts
in the stream's state and gives out signed changes: the new version with sign 1
and, if it replaces another, that one with sign -1. Sums and counts over signed
changes equal those over the versions that count now, so reports need no second look
at old records.

Calling Python for every single trip would cost milliseconds each, so trips share
their state in buckets, whose versions are compared all at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of the package


def clock_micros(time: Column) -> Column:
    """Microseconds from 1970 to a clock time, as if it were read in UTC."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")
    return ((days * 24 + F.hour(time)) * 60 + F.minute(time)) * 60_000_000 + seconds


KEY = ["key_1", "key_2"]  # 128 bits of hash stand for a key
HOUR_MS = 3_600_000


def pack(versions: pd.DataFrame) -> bytes:
    """A table of versions as bytes, for the state store."""
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(versions, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes, types: dict[str, str]) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas().astype(types)


def counted(tables: list[pd.DataFrame], order: list[str], latest: bool) -> pd.DataFrame:
    """The version of each key that is first by ``order``, or last; of equal ones, that of the first table."""
    every = pd.concat(tables, ignore_index=True)
    return every.sort_values(order, ascending=not latest, kind="stable").drop_duplicates(KEY)


def version_changes(
    records: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    latest: bool = False,
    until: str | None = None,
    delay: str = "1 day",
    buckets: int = 128,
) -> DataFrame:
    """``values`` and ``sign`` of each version that starts or ceases to count.

    Of the records of a key, the one that is first by ``order`` counts, or the last if
    ``latest``. Columns must be whole numbers or doubles; those in ``order`` are never
    null. Records without a key are left out.

    ``until`` names a column with the microsecond up to which other records of the key
    can matter. Once the stream's ``fetched_at`` has passed it by ``delay``, a timer
    drops the version from the state. Records that arrive later than ``delay`` out of
    order are ignored.

    A bucket's state is written anew when it changes. Take more buckets, before the
    first start, if many millions of keys are kept.
    """
    columns = [*KEY, *order, *values, *([until] if until else [])]
    doubles = {f.name for f in records.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    types = {c: "Float64" if c in doubles else "Int64" for c in columns}
    fields = [T.StructField(c, T.DoubleType() if c in doubles else T.LongType()) for c in values]
    changes = T.StructType([*fields, T.StructField("sign", T.IntegerType())])

    def update(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = unpack(state.get[0], types) if state.exists else pd.DataFrame({c: pd.Series(dtype=t) for c, t in types.items()})
        old["row"] = np.arange(len(old))
        best, waiting, rows = old, [], 0
        for frame in () if state.hasTimedOut else frames:
            waiting.append(frame[columns].astype(types).assign(row=-1))
            rows += len(frame)
            if rows > max(len(best), 100_000):
                best, waiting, rows = counted([best, *waiting], order, latest), [], 0
        if waiting:
            best = counted([best, *waiting], order, latest)
        gone, new = old[~np.isin(old["row"], best["row"])], best[best["row"] < 0]
        kept = best
        if until:
            kept = best[best[until] // 1000 >= state.getCurrentWatermarkMs()]
        if not len(kept):
            if state.exists:
                state.remove()
        else:
            if len(new) or len(kept) < len(old):
                state.update((pack(kept[columns]),))
            if until:
                state.setTimeoutTimestamp(int(kept[until].min()) // 1000 + HOUR_MS)
        yield pd.concat([gone.assign(sign=-1), new.assign(sign=1)])[changes.names]

    hashes = {"key_1": F.xxhash64(key), "key_2": F.xxhash64(F.lit(1), key)}
    keyed = records.where(F.col(key).isNotNull()).withColumns(hashes).withColumn("bucket", F.pmod("key_1", F.lit(buckets)))
    timers = GroupStateTimeout.NoTimeout
    if until:
        clock = F.timestamp_micros(clock_micros(F.col("fetched_at")))
        keyed = keyed.withColumn("fetched_at", clock).withWatermark("fetched_at", delay)
        columns_in, timers = [*columns, "fetched_at"], GroupStateTimeout.EventTimeTimeout
    else:
        columns_in = columns
    stored = T.StructType([T.StructField("versions", T.BinaryType())])
    return keyed.select("bucket", *columns_in).groupBy("bucket").applyInPandasWithState(update, changes, stored, "append", timers)
