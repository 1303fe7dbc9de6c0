"""Exact deduplication: frequent texts are settled map-side, the rest by an ordinary shuffle.

Only DataFrame functions are used.  Every text is reduced to the SHA-256 of its
normalised form.  A Misra-Gries pass (``freqItems``) names every digest that
may hold more than ``support`` of all rows, at most ``1 / support`` of them.
Their exact sizes and first ids come from an aggregate with map-side combine
and are broadcast, so the rows of a huge group of copies are never sent to one
task.  All other groups are small by construction and meet in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import fresh, same

# Runs of white space other than a single plain space; those already are in normal form.
_ODD_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

EXACT_GROUPS_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
), g AS (
  SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM t JOIN g USING (text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _ODD_SPACE, " "), 256)


def exact_groups(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents with equal normalised text form a group; its smallest doc_id is
    ``keep_id``.  A NULL doc_id is kept only in a group without any other id.
    Rows that repeat both id and text are one document written twice: each
    carries the same result, and all count in ``group_size``.  An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    rows = cut_lineage(docs.select(F.col("doc_id"), text_digest(F.col("text")).alias("text_sha256")))
    total = rows.count()
    summary = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    candidates = rows.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    frequent = cut_lineage(
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(*summary)
        .where(F.col("group_size") > support * total)
    )
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    others = rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
    grouped = others.join(others.groupBy("text_sha256").agg(*summary), "text_sha256")
    return settled.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged.

    The smallest doc_id stays; of rows that repeat id and text, one stays.
    """
    digest = fresh(docs, "text_sha256")
    left = docs.withColumn(digest, text_digest(F.col("text")))
    kept = (
        exact_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).distinct()
    )
    match = same([(left["doc_id"], kept["_id"])]) & (left[digest] == kept["_digest"])
    return left.join(kept, match, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
