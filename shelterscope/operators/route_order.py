"""Route-order positions of each scenario's rows, for export in route order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.runs import KEY, counted_rows
from .positions import ordered_positions

ROUTE_ORDER = ["vehID", "seq", "enterTime", "linkID", "leaveTime"]


def route_positions(rows: DataFrame, num_partitions: int | None = None, max_groups=None) -> DataFrame:
    """Add ``route_pos``, 1-based within each scenario in route order, gap-free.

    Uses range partitioning, so a scenario holding a large share of all rows
    is spread over many tasks (see :mod:`shelterscope.operators.positions`).
    """
    return ordered_positions(rows, KEY, ROUTE_ORDER, "route_pos", num_partitions, max_groups)


def sort_scenario_runs(trajectories: DataFrame, files: DataFrame) -> DataFrame:
    """Every row of every healthy counted run with its route position in the scenario."""
    rows = counted_rows(trajectories, files).drop("src_file")
    return route_positions(rows, max_groups=files).select(*KEY, "route_pos", "vehID", "linkID", "seq", "enterTime", "leaveTime")
