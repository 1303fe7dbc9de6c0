"""Writers for result tables and per-scenario run outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .runs import KEY


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df`` (Parquet by default; CSV gets a header and plain UTF-8)."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w = w.option("header", True)
    w.format(fmt).save(path)


def write_runs(df: DataFrame, path: str, order=None, fmt: str = "parquet") -> None:
    """One output folder per scenario (``state_id=../policy_id=..``), rows in ``order`` within it.

    Only the scenarios present in ``df`` are replaced (dynamic partition
    overwrite), so re-ingesting rerun scenarios leaves the others untouched.
    Rows are range partitioned on the scenario and ``order``: a scenario's
    rows may span several files whose names follow partition order, and each
    file is sorted.
    """
    cols = [*KEY, *(order or [])]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols) if order else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*KEY)
        .format(fmt)
        .save(path)
    )
