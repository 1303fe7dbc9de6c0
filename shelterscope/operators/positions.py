"""Exact 1-based positions within groups, without sending a group to one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` moves every row of a group
into a single task, and a global order (no partition) moves the whole table
there.  Here rows are range partitioned on (g, o), so a large group spreads
over many partitions; each partition is sorted locally, and a row's position
is its offset inside its partition plus the row counts of its group in all
earlier partitions.  Those counts form a table of at most
(partitions + groups) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    pos_col: str = "pos",
    num_partitions: int | None = None,
    max_groups: DataFrame | int | None = None,
) -> DataFrame:
    """Add ``pos_col``: 1 ... n within each group in ``order_cols`` order, gap-free.

    ``order_cols`` should make the order total (add key tie-breakers); rows
    that tie on every order column receive consecutive positions in either
    order.  ``max_groups`` bounds the number of groups (a count, or a table
    with at least one row per group); with it the per-partition offsets table
    is broadcast without evaluating it first.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*[F.col(g) for g in group_cols], *[F.col(c) if isinstance(c, str) else c for c in order_cols]]
    # The placed rows are stored, with partition and row number as ordinary
    # columns: a second range shuffle could draw other bounds than the first.
    placed = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    blocks = placed.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = blocks.select("_part", *group_cols, "_first", "_offset")
    if not group_cols:
        max_groups = 1
    if isinstance(max_groups, DataFrame):
        max_groups = max_groups.count()
    if max_groups is not None:
        blocks = broadcast_if_small(blocks, bound=n + int(max_groups))
    else:
        blocks = broadcast_if_small(blocks)
    join_cols = ["_part", *group_cols]
    return (
        _join_groups(placed, blocks, join_cols)
        .withColumn(pos_col, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_row", "_first", "_offset")
    )


def _join_groups(rows: DataFrame, blocks: DataFrame, names: list[str]) -> DataFrame:
    """Join in which NULL group values match each other."""
    other = blocks.withColumnsRenamed({c: f"{c}_block" for c in names})
    match = F.lit(True)
    for c in names:
        match = match & rows[c].eqNullSafe(other[f"{c}_block"])
    return rows.join(other, match).drop(*[f"{c}_block" for c in names])
