"""Input checks run before the dependent jobs: columns present, NULL cells, invalid ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import clean_edge_id
from ..sources.tables import ID_COLUMNS, TABLE_SCHEMAS, read_table

REPORT_SCHEMA = "table_name string, column_name string, present boolean, n_rows bigint, n_null bigint, n_invalid bigint"
SCENARIO_KEYS = ("state_id", "policy_id")


class InvalidInputError(ValueError):
    """An input table lacks a required column or has NULL scenario keys."""


def _invalid(col: str):
    if col in ID_COLUMNS:
        return F.count_if(F.col(col) < 0)
    if col == "edge_id":
        cleaned = clean_edge_id("edge_id")
        return F.count_if(F.col("edge_id").isNotNull() & ~cleaned.rlike(r"^-?\d+$"))
    return F.lit(0).cast("bigint")


def column_report(df: DataFrame, table: str) -> DataFrame:
    """One row per documented column of ``table``, from a single aggregate over the table."""
    documented = [c for c, _ in TABLE_SCHEMAS[table]]
    present = [c for c in documented if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(present):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), _invalid(c).alias(f"i{i}")]
    row = df.agg(*aggs)
    entries = []
    for c in documented:
        if c in present:
            i = present.index(c)
            entries += [F.lit(c), F.lit(True), F.col(f"n{i}"), F.col(f"i{i}")]
        else:
            entries += [F.lit(c), F.lit(False), F.lit(None).cast("bigint"), F.lit(None).cast("bigint")]
    stacked = F.stack(F.lit(len(documented)), *entries).alias("column_name", "present", "n_null", "n_invalid")
    return row.select(F.lit(table).alias("table_name"), stacked, "n_rows").select(
        "table_name", "column_name", "present", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"), F.col("n_invalid").cast("bigint").alias("n_invalid"),
    )


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The column report of every input table in ``folder``."""
    reports = [column_report(read_table(spark, folder, t), t) for t in TABLE_SCHEMAS]
    return reduce(DataFrame.unionByName, reports)


def require_valid(report: DataFrame) -> None:
    """Raise before dependent jobs run when a column is missing or a scenario key is NULL."""
    bad = report.where(
        ~F.col("present") | (F.col("column_name").isin(*SCENARIO_KEYS) & (F.col("n_null") > 0))
    ).collect()
    if bad:
        parts = [
            f"{r.table_name}.{r.column_name}: " + ("missing" if not r.present else f"{r.n_null} NULL keys")
            for r in bad
        ]
        raise InvalidInputError("invalid inputs: " + "; ".join(parts))
