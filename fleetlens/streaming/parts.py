"""Tables kept as parts, one for each micro-batch, and folded into one now and then.

A batch that is run again after a failure overwrites its own part, so nothing is lost
or counted twice. Every so many batches all parts so far are folded into a whole;
readers take the newest whole and the parts after it, so reading stays cheap however
long a stream runs. Older parts stay for those who still read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources.catalog import hadoop_path

FOLD_EVERY = 50


def finished(spark: SparkSession, table: str, kind: str) -> list[int]:
    """Batch numbers of the finished folders of a kind (``part`` or ``whole``)."""
    fs, path = hadoop_path(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    found = [n for n in names if n.startswith(f"{kind}-") and fs.exists(hadoop_path(spark, f"{table}/{n}/_SUCCESS")[1])]
    return sorted(int(n.removeprefix(f"{kind}-")) for n in found)


def read_parts(spark: SparkSession, table: str, schema, before: int | None = None) -> DataFrame:
    """The rows of all batches (or of those ``before`` one), some of them folded already."""
    wholes, parts = ([n for n in finished(spark, table, kind) if before is None or n < before] for kind in ("whole", "part"))
    folders = [f"{table}/whole-{wholes[-1]:09d}"] if wholes else []
    folders += [f"{table}/part-{n:09d}" for n in parts if not wholes or n > wholes[-1]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_part(rows: DataFrame, table: str, batch_id: int, fold: Callable[[DataFrame], DataFrame] | None = None, every: int = FOLD_EVERY) -> None:
    """Write the part of a batch; after every so many batches, fold all rows so far.

    ``fold`` must give the same result whether its input was folded in part or not.
    """
    rows.write.mode("overwrite").parquet(f"{table}/part-{batch_id:09d}")
    if fold and (batch_id + 1) % every == 0:
        whole = fold(read_parts(rows.sparkSession, table, rows.schema, batch_id + 1))
        whole.write.mode("overwrite").parquet(f"{table}/whole-{batch_id:09d}")


def run_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``: up to the data there is, or for ever."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
