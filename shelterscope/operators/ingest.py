"""Typed, scenario-keyed trajectory rows of counted runs, with failed runs set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.runs import KEY, LOG_COLUMNS, counted_rows, run_catalog
from ..sources.sinks import write_runs, write_table


def ingest_trajectories(trajectories: DataFrame, files: DataFrame) -> DataFrame:
    """Every row (repeats included) of every counted, healthy run, keyed by scenario."""
    rows = counted_rows(trajectories, files)
    return rows.select(*KEY, *LOG_COLUMNS, "src_file")


def quarantine(trajectories: DataFrame, files: DataFrame) -> DataFrame:
    """Counted runs that failed: (state_id, policy_id, src_file, reason)."""
    cat = run_catalog(trajectories, files).where("failed")
    return cat.select(
        *KEY,
        "src_file",
        F.format_string("%d rows with NULL enterTime or leaveTime", F.col("n_bad_rows")).alias("reason"),
    )


def ingest_to(trajectories: DataFrame, files: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write healthy counted runs partitioned by scenario, replacing only the scenarios written,
    and write the failed runs with their reason."""
    write_runs(ingest_trajectories(trajectories, files), table_path)
    write_table(quarantine(trajectories, files), quarantine_path)
