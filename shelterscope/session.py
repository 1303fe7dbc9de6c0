"""Session helpers: the checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Row bound below which a small side table (file manifests, edge lists,
# dimension tables) is broadcast.  Rows of these tables are narrow (a few
# ids and a file name), so a million rows stays well under 200 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names a shared folder in ``spark.checkpoint.dir``; Spark then
    uses it for checkpoints and so does this library.  Only a local session
    (``local[...]`` master, as in tests) with nothing set gets a fresh folder
    under the system temp directory; any other session without the setting
    is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            # A folder on the driver's own disk is not visible to executors,
            # and a checkpoint there does not survive a lost machine.
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster (e.g. on HDFS or object storage)"
            )
        configured = tempfile.mkdtemp(prefix="shelterscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used where a plan is reused by several later jobs (for example the
    training table feeding several model fits), so a lost executor re-reads
    the checkpoint instead of recomputing the trajectory aggregation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared checkpoint folder, far smaller than a checkpoint."""
    path = scratch_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | int | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be small.

    ``bound`` is a row count, or a (source) table with at least as many rows
    as ``df``, e.g. the file manifest for a list of chosen files; counting
    that small table is cheaper than evaluating ``df``.  Without a bound the
    frame itself is counted.  Above ``max_rows`` the frame is returned
    unchanged and Spark plans a shuffle join (adaptive execution may still
    switch to a broadcast from runtime sizes).
    """
    if isinstance(bound, int):
        n = bound
    else:
        n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df
