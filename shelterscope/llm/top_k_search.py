"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into matrix blocks where they are read.  Query blocks are
sent to every column of a grid, candidate blocks to one column each, so each
pair of blocks meets exactly once.  A task multiplies the pair, keeps the best
``k`` of each query in the tile, folds them into the query block's running
lists, and hands on one short list per query.  A last aggregate merges those.
Work is the stated queries against all rows; no task holds more than two
blocks and one query block's lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 1024
QUERY_ROWS = 1024
BLOCK_ROWS = 8192

# Below this size sums of products are exact in doubles, so BLAS can multiply them.
_EXACT = 2.0**52
_SHORT = 2**15 - 1


def _packer(rows: int):
    """Pack the finite vectors of a partition into blocks of at most ``rows`` of one length."""

    def block(ids, vectors):
        m = np.stack(vectors)
        ids = np.asarray(ids, np.int64)
        if np.abs(m).max(initial=0) <= _SHORT:
            m = m.astype(np.int16)
        return {"dim": m.shape[1], "ids": ids.tobytes(), "matrix": m.tobytes()}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, tuple[list, list]] = {}
        for b in batches:
            out = []
            for i, v in zip(b["vec_id"], b["vector"]):
                if v is None:
                    continue
                x = np.floor(PRECISION * np.asarray(v, np.float64))
                if not np.isfinite(x).all():  # NULL components arrive as NaN
                    continue
                ids, vectors = waiting.setdefault(len(x), ([], []))
                ids.append(i)
                vectors.append(x)
                if len(ids) == rows:
                    out.append(block(*waiting.pop(len(x))))
            if out:
                yield pd.DataFrame(out)
        if waiting:
            yield pd.DataFrame([block(*w) for w in waiting.values()])

    return pack


def _matrix(raw: bytes, rows: int, dim: int) -> np.ndarray:
    """The vectors of a block, whose components were packed as short integers if all are small."""
    kind = np.int16 if len(raw) == 2 * rows * dim else np.float64
    return np.frombuffer(raw, kind).reshape(rows, dim).astype(np.float64)


def _products(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Integer inner products, exact for any values whose products fit 64 bits."""
    top = np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * queries.shape[1]
    if top < _EXACT:
        return (queries @ block.T).astype(np.int64)
    return queries.astype(np.int64) @ block.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the ``k`` greatest scores, ties to smaller ids, leaving out ``own``: row number, id, score."""
    order = np.argsort(ids, kind="stable")
    ids, scores = ids[order], scores[:, order]
    n = len(ids)
    valid = ids[None, :] != own[:, None]
    if np.abs(scores).max(initial=0) < 2**62 // max(n, 1):
        # One number holds score and place, so that a partial selection settles ties as well.
        packed = np.where(valid, scores * n + (n - 1 - np.arange(n)), np.iinfo(np.int64).min)
        if n > k:
            part = np.argpartition(packed, n - k, axis=1)[:, n - k :]
        else:
            part = np.broadcast_to(np.arange(n), scores.shape)
    else:
        part = np.stack([np.lexsort((np.arange(n), -s, ~v))[:k] for s, v in zip(scores, valid)])
    rows = np.repeat(np.arange(len(scores)), part.shape[1])
    cols = part.ravel()
    keep = valid[rows, cols]
    rows, cols = rows[keep], cols[keep]
    return rows, ids[cols], scores[rows, cols]


def _multiply(k: int):
    def lists(own, rows, ids, scores):
        """Cut running lists back to the k best per query."""
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        starts = np.searchsorted(rows, np.arange(len(own)))
        keep = np.arange(len(rows)) - starts[rows] < k
        return rows[keep], ids[keep], scores[keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, own, queries, kept = None, None, None, None

        def done():
            rows, ids, scores = kept
            return pd.DataFrame({"query_id": own[rows], "vec_id": ids, "score": scores})

        for b in batches:
            for q_ids, q_matrix, ids, matrix, dim in b.itertuples(index=False):
                if key != q_ids:
                    if key is not None:
                        yield done()
                    key, own = q_ids, np.frombuffer(q_ids, np.int64)
                    queries = _matrix(q_matrix, len(own), dim)
                    kept = tuple(np.empty(0, np.int64) for _ in range(3))
                ids = np.frombuffer(ids, np.int64)
                found = best(_products(queries, _matrix(matrix, len(ids), dim)), ids, own, k)
                kept = lists(own, *(np.concatenate(x) for x in zip(kept, found)))
        if key is not None:
            yield done()

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, columns: int | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query: query_id, rank, vec_id, score.

    Both inputs hold vec_id and embedding.  Components become
    floor(1024 * x); the score is their integer inner product.  A query's own id
    is no candidate.  Ties go to the smaller vec_id.  Vectors that are NULL, hold
    NULL or non-finite components, or lack an id take no part; vectors of
    different lengths are never compared.  Rows of ``vectors`` that repeat an id
    are candidates of their own; a repeated query is asked once, with its
    smallest vector.  ``columns`` is the width of the grid.
    """
    spark = vectors.sparkSession
    columns = columns or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "dim int, ids binary, matrix binary"
    read = lambda df: df.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").alias("vector"))
    blocks = read(vectors).mapInPandas(_packer(BLOCK_ROWS), schema)
    once = read(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = once.mapInPandas(_packer(QUERY_ROWS), schema)
    asked = asked.select(
        "dim",
        F.col("ids").alias("q_ids"),
        F.col("matrix").alias("q_matrix"),
        F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"),
    )
    blocks = blocks.withColumn("column", F.pmod(F.xxhash64("ids"), F.lit(columns)).cast("int"))
    # Spark takes the queries for small, as it doesn't foresee that every column gets them; sent to all
    # executors at once, they would have to fit in the driver.
    place = lambda df: df.repartition(columns, "dim", "column")
    pairs = place(asked).hint("merge").join(place(blocks), ["dim", "column"]).select("q_ids", "q_matrix", "ids", "matrix", "dim")
    partial = pairs.mapInPandas(_multiply(k), "query_id long, vec_id long, score long")
    # Each column of the grid hands on k rows per query at most; a tree of aggregates merges them.
    item = F.struct((-F.col("score")).alias("cost"), "vec_id")
    merge = lambda items: F.slice(F.array_sort(items), 1, k)
    part = F.pmod(F.col("vec_id"), F.lit(16)).alias("part")
    first = partial.groupBy("query_id", part).agg(merge(F.collect_list(item)).alias("items"))
    merged = first.groupBy("query_id").agg(merge(F.flatten(F.collect_list("items"))).alias("items"))
    return merged.select("query_id", F.posexplode("items").alias("at", "item")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("item.vec_id").alias("vec_id"),
        (-F.col("item.cost")).alias("score"),
    )
