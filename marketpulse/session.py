"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that a join broadcasts; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that one task sorts at most, so that they stay in its memory.
SORTED_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    In local mode, where no folder is configured, a private temporary folder is
    created and installed as the checkpoint folder. On a cluster the setting is
    required, because machine-local folders are not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketpulse-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, rows: int | None, *keys: str) -> DataFrame:
    """``df`` divided by ``keys`` for a sort of its ``rows`` rows.

    Adaptive execution sets the number of tasks, unless it would give them more than ``SORTED_ROWS``.
    """
    tasks = -(-(rows or 0) // SORTED_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side is proven small by counting it.

    ``rows`` passes an upper bound on the side's rows already known, so no
    count is run. Larger sides are returned as they are, so the join falls back
    to a shuffled join (which adaptive execution may still convert at runtime).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
