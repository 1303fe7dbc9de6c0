"""Which simulator output files count for each scenario, and which runs failed.

A scenario (state_id, policy_id) may have several output files: reruns under
another folder, stray copies with a non-matching name, summary files.  Only
names ending ``simrun_{state}_{policy}_trajectory.csv`` carry a key; among the
matching files of a key the one written last (then the greatest name) counts.
A counted file with any NULL enterTime or leaveTime is a failed run.

These decisions are made on the file manifest (one row per file) plus a scan
of the trajectory rows filtered to NULL times; that filter is pushed into the
Parquet reader, whose row-group statistics let it skip clean row groups.  The
trajectory scan proper is then reduced to healthy counted files before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import run_key
from ..session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

KEY = ["state_id", "policy_id"]
LOG_COLUMNS = ["vehID", "linkID", "seq", "enterTime", "leaveTime"]


def keyed_files(files: DataFrame) -> DataFrame:
    """The manifest with state_id and policy_id parsed from each name (NULL when ignored)."""
    state, policy = run_key("src_file")
    return files.select(
        "src_file", "n_bytes", "written_at", state.alias("state_id"), policy.alias("policy_id")
    )


def ranked_files(files: DataFrame) -> DataFrame:
    """Matching files with ``version``: 1 for the counted file of its key, 2 for the one before, ...

    A key has a handful of files, so the window partitions stay tiny.
    """
    w = Window.partitionBy(*KEY).orderBy(F.desc("written_at"), F.desc("src_file"))
    return (
        keyed_files(files)
        .where(F.col("state_id").isNotNull())
        .withColumn("version", F.row_number().over(w))
    )


def counted_files(files: DataFrame) -> DataFrame:
    """One row per scenario key: the counted file (latest written_at, then greatest name)."""
    latest = (
        keyed_files(files)
        .where(F.col("state_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(F.struct("written_at", "src_file")).alias("m"))
    )
    return latest.select(
        *KEY, F.col("m.src_file").alias("src_file"), F.col("m.written_at").alias("written_at")
    )


def bad_row_counts(trajectories: DataFrame) -> DataFrame:
    """Per file, the rows with a NULL enterTime or leaveTime (files without any are absent)."""
    return (
        trajectories.where(F.col("enterTime").isNull() | F.col("leaveTime").isNull())
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("n_bad_rows"))
    )


def run_catalog(trajectories: DataFrame, files: DataFrame) -> DataFrame:
    """Counted file per scenario key with its NULL-time row count and ``failed`` flag."""
    bad = bad_row_counts(trajectories)
    return (
        counted_files(files)
        .join(bad, "src_file", "left")
        .withColumn("n_bad_rows", F.coalesce("n_bad_rows", F.lit(0)))
        .withColumn("failed", F.col("n_bad_rows") > 0)
    )


def counted_rows(
    trajectories: DataFrame,
    files: DataFrame,
    catalog: DataFrame | None = None,
    include_failed: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Trajectory rows of counted files, keyed by scenario; rows of other files are dropped.

    ``catalog`` is :func:`run_catalog` of the inputs (computed when not
    given).  Failed runs are dropped too unless ``include_failed``.  The
    chosen-file list is broadcast when the manifest, which has a row for every
    counted file, is within ``max_broadcast_rows``; the filter then runs inside
    the scan stage and superseded or stray files never reach a shuffle.
    Otherwise the join is a shuffle join.
    """
    catalog = catalog if catalog is not None else run_catalog(trajectories, files)
    if not include_failed:
        catalog = catalog.where(~F.col("failed"))
    chosen = broadcast_if_small(catalog.select("src_file", *KEY), max_broadcast_rows, bound=files)
    return trajectories.select("src_file", *LOG_COLUMNS).join(chosen, "src_file")
