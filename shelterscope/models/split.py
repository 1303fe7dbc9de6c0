"""Reproducible hold-out splits and cross-validation folds keyed by scenario.

Membership follows a seeded hash of the key columns, so it does not depend on
row order, partitioning or values.  Exact sizes come from distributed
positions in hash order (no single-task global sort).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import ordered_positions

KEY = ["state_id", "policy_id"]


def _hash_order(df: DataFrame, keys, seed: int, salt: str) -> DataFrame:
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) for k in keys])
    return ordered_positions(df.withColumn("_h", h), [], ["_h", *keys], "_pos").drop("_h")


def holdout_split(labelled: DataFrame, test_size: float = 0.1, seed: int = 43, keys=KEY) -> DataFrame:
    """Per key: ``is_test`` marking exactly ceil(n * test_size) of the n keys as test."""
    distinct = labelled.select(*keys).distinct()
    n = distinct.count()
    k = math.ceil(n * float(test_size))
    pos = _hash_order(distinct, keys, seed, "holdout")
    return pos.select(*keys, (F.col("_pos") <= k).alias("is_test"))


def train_valid_split(train_keys: DataFrame, valid_size: float = 0.1, seed: int = 43, keys=KEY) -> DataFrame:
    """Per key of the training part: ``is_valid`` marking exactly ceil(n * valid_size) of the n keys for validation.

    The draw is independent of the one between training and test, so both can share a seed.
    """
    distinct = train_keys.select(*keys).distinct()
    k = math.ceil(distinct.count() * float(valid_size))
    pos = _hash_order(distinct, keys, seed, "validation")
    return pos.select(*keys, (F.col("_pos") <= k).alias("is_valid"))


def assign_folds(train_keys: DataFrame, k: int = 5, seed: int = 43, keys=KEY) -> DataFrame:
    """Per key: ``fold`` in 0 ... k-1, dealt round-robin in seeded hash order (sizes differ by at most one)."""
    pos = _hash_order(train_keys.select(*keys).distinct(), keys, seed, "folds")
    return pos.select(*keys, ((F.col("_pos") - 1) % int(k)).cast("int").alias("fold"))
