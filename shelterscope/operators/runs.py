"""Reports on simulator output files: manifest status, reruns and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import RUN_FILE_PATTERN
from ..sources.runs import KEY, bad_row_counts, keyed_files, ranked_files, run_catalog
from .arrivals import mark_arrived, vehicle_summaries
from ..session import broadcast_if_small
from .scenario import scenario_grid

MANIFEST_COLUMNS = ["src_file", "state_id", "policy_id", "written_at", "status", "n_rows", "n_bad_rows"]


def file_row_counts(trajectories: DataFrame) -> DataFrame:
    """Per file: rows (repeats included) and rows with a NULL time.

    Partial aggregation leaves one row per file per task before the shuffle.
    """
    return trajectories.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("enterTime").isNull() | F.col("leaveTime").isNull()).alias("n_bad_rows"),
    )


def run_manifest(trajectories: DataFrame, files: DataFrame) -> DataFrame:
    """Every output file with its key and status: used, superseded, empty, failed or ignored."""
    versions = ranked_files(files).select("src_file", "version")
    counts = file_row_counts(trajectories)
    m = keyed_files(files).join(versions, "src_file", "left").join(counts, "src_file", "left")
    n_rows = F.coalesce("n_rows", F.lit(0))
    n_bad = F.coalesce("n_bad_rows", F.lit(0))
    status = (
        F.when(F.col("state_id").isNull(), "ignored")
        .when(F.col("version") > 1, "superseded")
        .when(n_rows == 0, "empty")
        .when(n_bad > 0, "failed")
        .otherwise("used")
    )
    return m.select(
        "src_file",
        "state_id",
        "policy_id",
        "written_at",
        status.alias("status"),
        n_rows.cast("bigint").alias("n_rows"),
        n_bad.cast("bigint").alias("n_bad_rows"),
    )


def rerun_consistency(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """For keys with two or more matching files, the counted run against the one written before it.

    Only the two newest files of rerun keys are scanned: their names are a
    small list, broadcast into the trajectory scan.
    """
    ranked = ranked_files(files)
    rerun_keys = ranked.where(F.col("version") == 2).select(*KEY)
    pair = ranked.where(F.col("version") <= 2).join(rerun_keys, KEY, "left_semi")
    chosen = broadcast_if_small(pair.select("src_file", *KEY, "version"), bound=files)
    rows = trajectories.join(chosen, "src_file")
    vehicles = mark_arrived(vehicle_summaries(rows, keys=(*KEY, "version", "vehID")), edges)
    per_file = vehicles.groupBy(*KEY, "version").agg(F.count_if("arrived").alias("arrived"))
    bad = bad_row_counts(trajectories)
    files_state = (
        pair.join(bad, "src_file", "left")
        .join(per_file, [*KEY, "version"], "left")
        .select(
            *KEY,
            "version",
            "src_file",
            (F.coalesce("n_bad_rows", F.lit(0)) > 0).alias("failed"),
            "arrived",
        )
        .withColumn("arrived", F.when(~F.col("failed"), F.col("arrived")))
    )
    cur = files_state.where("version = 1").alias("c")
    prev = files_state.where("version = 2").alias("p")
    return cur.join(prev, KEY).select(
        *[F.col(f"c.{k}").alias(k) for k in KEY],
        F.col("c.src_file").alias("counted_file"),
        F.col("p.src_file").alias("previous_file"),
        F.col("c.arrived").cast("bigint").alias("counted_arrived"),
        F.col("p.arrived").cast("bigint").alias("previous_arrived"),
        F.col("c.failed").alias("counted_failed"),
        F.col("p.failed").alias("previous_failed"),
    )


def coverage_report(
    trajectories: DataFrame, files: DataFrame, states: DataFrame, policies: DataFrame
) -> DataFrame:
    """One row: files matched, grid size, and grid scenarios counted, failed and absent."""
    files_matched = files.agg(F.count_if(F.col("src_file").rlike(RUN_FILE_PATTERN))).first()[0]
    grid = scenario_grid(states, policies).select(*KEY)
    runs = run_catalog(trajectories, files).select(*KEY, "failed")
    cov = grid.join(runs, KEY, "left").agg(
        F.count(F.lit(1)).alias("grid_size"),
        F.count("failed").alias("scenarios_counted"),
        F.count_if(F.col("failed")).alias("scenarios_failed"),
        F.count_if(F.col("failed").isNull()).alias("scenarios_absent"),
    )
    return cov.select(
        F.lit(files_matched).cast("bigint").alias("files_matched"),
        *[F.col(c).cast("bigint").alias(c) for c in ["grid_size", "scenarios_counted", "scenarios_failed", "scenarios_absent"]],
    )
