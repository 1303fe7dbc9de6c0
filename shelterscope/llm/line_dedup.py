"""Line deduplication over overlapping windows of three lines.

A window is three consecutive lines.  Windows are hashed, the ones that occur
more than once in the corpus are found with one aggregate, and every occurrence
but the first (smallest document id, then position) marks its three lines.
Overlapping marks merge, and marked lines are removed.  A removed line always
has an equal line earlier in the corpus, so at least one copy of it stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import stored
from .common import same

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """A row per window: document key, position of its first line, 128-bit hash.

    Lines are compared without white space at their ends.  Windows of blank
    lines only are left out, and texts of under three lines have none.
    """
    lines = F.transform(F.split(F.col("text"), "\n"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    parts = [F.expr(f"lines[at + {i}]") for i in range(WINDOW)]
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines"))
        .where(F.size("lines") >= WINDOW)
        .select("*", F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW)).alias("at"))
        .where(F.length(F.concat(*parts)) > 0)
        .select(
            "doc_id", "text_key", "at", F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2")
        )
    )


def later_windows(docs: DataFrame) -> DataFrame:
    """Per document key, the positions (``windows``) of its windows that occur earlier in the corpus."""
    windows = line_windows(docs)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "at", "text_key")
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("h1", "h2", "first")
    )
    # Stored, so that Spark deals both sides anew and can split a frequent window.
    return (
        windows.join(stored(repeated), ["h1", "h2"])
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("at").alias("windows"))
    )


@F.pandas_udf(StringType())
def _without(text: pd.Series, windows: pd.Series) -> pd.Series:
    out = []
    for t, at in zip(text, windows):
        if at is not None and len(at):
            lines = t.split("\n")
            keep = np.ones(len(lines), bool)
            for i in range(WINDOW):
                keep[np.asarray(at) + i] = False
            t = "\n".join(x for x, k in zip(lines, keep) if k)
        out.append(t)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without repeated windows, n_removed (lines taken out).

    A NULL text stays NULL.  Rows that repeat a document's id and text are one
    document and get the same result.  Documents with a NULL id count as the
    last of the corpus.  Other columns are ignored.
    """
    found = later_windows(docs).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = texts.join(found, same([(texts["doc_id"], found["_id"])]) & (texts["text_key"] == found["_key"]), "left")
    covered = F.size(
        F.array_distinct(F.flatten(F.transform("windows", lambda p: F.array(*[p + i for i in range(WINDOW)]))))
    )
    return joined.select(
        "doc_id",
        _without("text", "windows").alias("text"),
        F.when(F.col("windows").isNull(), 0).otherwise(covered).alias("n_removed"),
    )
