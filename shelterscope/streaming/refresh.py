"""Incremental refresh of the stored scenario-metrics table.

State lives under one folder:

* ``metrics/v=N``  the full metrics table of version N (one row per grid scenario)
* ``runs/v=N``     per scenario key, a digest of the inputs used for version N:
                   its counted file and the rows of it, the fleet size, the shelter edges
* ``commits``      one appended row per completed version

A run compares the current inputs with those recorded for the last committed
version, recomputes only the scenarios whose inputs changed (a new, repeated or
rewritten run, rows that came late, another fleet size or set of edges) plus
scenarios that entered the grid, merges them by key into the stored rows, writes version N+1 and then appends
its commit row.  A run that stops before the commit leaves the previous
version current, and the next run simply redoes the work, so no file's
effect is ever doubled or lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scenario import METRIC_COLUMNS, scenario_grid, scenario_metrics
from ..session import broadcast_if_small, cut_lineage
from ..sources.runs import KEY, counted_files, keyed_files


# Up to this many changed scenarios are turned into literal partition filters.
MAX_PRUNING_KEYS = 10_000
# Up to this many file names of changed scenarios are turned into a literal filter.
MAX_PRUNING_FILES = 1_000


@dataclass
class RefreshResult:
    version: int
    changed: int


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_version(spark: SparkSession, state_path: str) -> int:
    commits = _read(spark, f"{state_path}/commits")
    if commits is None:
        return 0
    v = commits.agg(F.max("version")).first()[0]
    return int(v or 0)


def stored_metrics(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The metrics table of the last committed version, or None before the first run."""
    v = current_version(spark, state_path)
    return None if v == 0 else spark.read.parquet(f"{state_path}/metrics/v={v}")


def _inputs(trajectories: DataFrame, files: DataFrame, edges: DataFrame, states: DataFrame, grid: DataFrame) -> DataFrame:
    """Per scenario of the grid, a digest of everything its metrics are computed from."""
    sizes = files.groupBy("src_file").agg(F.max("n_bytes").alias("n_bytes"))
    rows = trajectories.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
    runs = counted_files(files).join(sizes, "src_file", "left").join(rows, "src_file", "left")
    fleets = states.groupBy("state_id").agg(F.sort_array(F.collect_list("N_total")).alias("fleet"))
    edge_digest = edges.agg(F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()[0]
    used = F.struct("src_file", "written_at", "n_bytes", "n_rows", "fleet", F.lit(str(edge_digest)).alias("edges"))
    return (
        grid.join(runs.select(*KEY, "src_file", "written_at", "n_bytes", "n_rows"), KEY, "left")
        .join(fleets, "state_id", "left")
        .select(*KEY, F.sha2(F.to_json(used), 256).alias("inputs"))
    )


def refresh_metrics(
    state_path: str,
    trajectories: DataFrame,
    files: DataFrame,
    edges: DataFrame,
    states: DataFrame,
    policies: DataFrame,
    touched_keys: DataFrame | None = None,
) -> RefreshResult:
    """Bring the stored table up to date; ``touched_keys`` forces recomputing extra scenarios.

    When ``trajectories`` carries state_id and policy_id columns (rows stored
    partitioned by the key parsed from their file name), only the changed
    scenarios' rows are read.  Otherwise row groups are skipped whose file names
    show that they hold no rows of a few changed scenarios.
    """
    spark = files.sparkSession
    v = current_version(spark, state_path)
    grid = scenario_grid(states, policies).select(*KEY)
    now = cut_lineage(_inputs(trajectories, files, edges, states, grid))
    if v == 0:
        changed = grid
        stored = None
    else:
        before = spark.read.parquet(f"{state_path}/runs/v={v}")
        stored = spark.read.parquet(f"{state_path}/metrics/v={v}")
        # A record without digests says nothing about its inputs, so all is computed again.
        known = "inputs" in before.columns
        changed = now.join(before, [*KEY, "inputs"], "left_anti").select(*KEY) if known else grid
        if touched_keys is not None:
            changed = changed.unionByName(touched_keys.select(*KEY))
        changed = changed.join(grid, KEY, "left_semi").distinct()
    changed = changed.cache()
    n_changed = changed.count()
    if v > 0 and n_changed == 0 and stored.count() == grid.count():
        changed.unpersist()
        return RefreshResult(v, 0)
    # Only the manifest rows of changed keys are considered, so the trajectory
    # scan reads only their counted files.
    changed_b = broadcast_if_small(changed, bound=n_changed)
    if set(KEY) <= set(trajectories.columns):
        # Rows stored partitioned by scenario key: read only the changed
        # scenarios' partitions.  The changed states and policies (a counted,
        # bounded set) become literal partition filters, pruned when files are
        # listed; the semi-join then keeps exactly the changed pairs.
        if n_changed <= MAX_PRUNING_KEYS:
            ks = changed.collect()
            trajectories = trajectories.where(
                F.col("state_id").isin(sorted({r.state_id for r in ks}))
                & F.col("policy_id").isin(sorted({r.policy_id for r in ks}))
            )
        trajectories = trajectories.join(changed_b, KEY, "left_semi").drop(*KEY)
    kf = keyed_files(files).join(changed_b, KEY, "left_semi").select("src_file", "n_bytes", "written_at")
    if v > 0 and n_changed <= MAX_PRUNING_FILES and not set(KEY) <= set(trajectories.columns):
        names = [r.src_file for r in counted_files(kf).select("src_file").collect()]
        trajectories = trajectories.where(F.col("src_file").isin(names))
    fresh = scenario_metrics(trajectories, kf, edges, states, policies).join(changed_b, KEY, "left_semi")
    if stored is None:
        merged = fresh
    else:
        kept = stored.join(changed, KEY, "left_anti").join(grid, KEY, "left_semi")
        merged = kept.unionByName(fresh)
    nv = v + 1
    merged.select(*METRIC_COLUMNS).write.mode("overwrite").parquet(f"{state_path}/metrics/v={nv}")
    now.write.mode("overwrite").parquet(f"{state_path}/runs/v={nv}")
    spark.createDataFrame([(nv,)], "version int").withColumn("committed_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(f"{state_path}/commits")
    changed.unpersist()
    return RefreshResult(nv, n_changed)
