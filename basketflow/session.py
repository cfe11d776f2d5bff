"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a dimension may hold and still be shipped whole to every task.
DEFAULT_BROADCAST_ROW_LIMIT = 5_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, landing areas and exports go below it, so they survive
    the loss of any executor.  A cluster session that names no such folder is
    refused, since a machine-local default would not be visible to the other
    executors.  A single-machine session (``local`` master, as in tests) that
    names none gets a fresh folder of its own, registered in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="basketflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run of a
    job (stream checkpoints, landing areas, exports)."""
    return f"{checkpoint_root(spark)}/basketflow/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint root and read back, so
    that what follows neither computes it again nor depends on its tasks."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most
    ``max_rows`` rows; a larger side is returned unchanged, so the planner
    falls back to a shuffled join (with AQE splitting skewed partitions).

    The check runs a count over ``max_rows + 1`` rows at most, which is cheap
    for the dimension tables this is used on.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
