"""Declared schemas of the input tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

N_ZONES = 32
N_SHELTERS = 6
ZONES = tuple(range(N_ZONES))
SHELTERS = tuple(range(N_SHELTERS))

ZONE_COLUMNS = tuple(f"zone{z}" for z in ZONES)
SHELTER_COLUMNS = tuple(f"shelter{s}" for s in SHELTERS)

# Documented columns and Spark types of every input table.
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "trajectories": [
        ("src_file", "string"),
        ("vehID", "bigint"),
        ("linkID", "bigint"),
        ("seq", "bigint"),
        ("enterTime", "bigint"),
        ("leaveTime", "bigint"),
    ],
    "trajectory_files": [
        ("src_file", "string"),
        ("n_bytes", "bigint"),
        ("written_at", "timestamp"),
    ],
    "demand_states": [
        ("state_id", "bigint"),
        ("family", "string"),
        ("variant", "int"),
        ("N_total", "bigint"),
        *[(c, "bigint") for c in ZONE_COLUMNS],
    ],
    "zone_allocations": [
        ("state_id", "bigint"),
        ("policy_id", "bigint"),
        ("zone32_id", "bigint"),
        ("shelter_id", "bigint"),
        ("assigned_vehicles", "double"),
    ],
    "shelter_policies": [
        ("policy_id", "bigint"),
        ("family", "string"),
        ("note", "string"),
        *[(c, "double") for c in SHELTER_COLUMNS],
        ("sum", "double"),
        ("min", "double"),
        ("max", "double"),
    ],
    "zone_distances": [
        ("zone32_id", "bigint"),
        *[(c, "double") for c in SHELTER_COLUMNS],
    ],
    "shelter_edges": [
        ("shelter_id", "bigint"),
        ("shelter_name", "string"),
        ("capacity_vehicles", "bigint"),
        ("edge_id", "string"),
    ],
}

# Columns that name entities and must be non-negative integers when present.
ID_COLUMNS = ("state_id", "policy_id", "zone32_id", "shelter_id", "vehID", "linkID", "seq")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class MissingColumnsError(ValueError):
    """An input table lacks columns a job needs."""


def require_columns(df: DataFrame, names, table: str = "input") -> DataFrame:
    """Fail fast, before any job runs, when ``df`` lacks one of ``names``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def cast_columns(df: DataFrame, types: dict[str, str], keys=()) -> DataFrame:
    """Strict casts (ANSI: an unparsable value fails the job) and a job error on NULL ``keys``."""
    from pyspark.sql import functions as F

    out = []
    for c in df.columns:
        col = F.col(c).cast(types[c]) if c in types else F.col(c)
        if c in keys:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"NULL key in column {c}")).cast(types.get(c, "bigint"))).otherwise(col)
        out.append(col.alias(c))
    return df.select(*out)
