"""Test tables, DuckDB views over them, and comparison of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "trajectories",
    "trajectory_files",
    "shelter_edges",
    "demand_states",
    "shelter_policies",
    "zone_allocations",
    "zone_distances",
]


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v, places=6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10.0 ** -places:
            return 0.0
        return float(f"{v:.{places + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places=6):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, places=6):
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    exp = normalized(duck_rows, places)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
