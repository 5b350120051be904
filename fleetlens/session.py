"""Session helpers: where jobs may write shared, durable data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The folder that all machines share, the same for every session that names it.

    It is the setting ``spark.checkpoint.dir``; Spark's own checkpoints go to a
    fresh subfolder of it in every application, so stored tables are kept beside
    those. A local session (tests, a laptop) without the setting gets a folder of
    its own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        base = tempfile.mkdtemp(prefix="fleetlens-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of about 4 MB, unless the session names another size.

    By default a batch has 10,000 rows or 64 MB. Of long texts that is so much that
    each task holds it several times over, outside the heap and in Python.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared root that no other call gets."""
    return f"{shared_root(spark)}/fleetlens/runs/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later branches read the checkpoint files instead of recomputing the
    plan, and a lost executor costs a re-read, not a recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and return it as read from there.

    Like ``reliable_checkpoint``, but compressed, and readers take only the columns they need.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
