"""Splits, scaling, least squares, the neural network and evaluation measures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterscope.models import split


def keys_df(spark, n, parts=3):
    return spark.createDataFrame([(i % 7, i) for i in range(n)], "state_id bigint, policy_id bigint").repartition(parts)


def test_holdout_is_exact_and_layout_free(spark):
    a = split.holdout_split(keys_df(spark, 103, 1), 0.1, 43)
    b = split.holdout_split(keys_df(spark, 103, 5), 0.1, 43)
    ta = {(r.state_id, r.policy_id) for r in a.where("is_test").collect()}
    tb = {(r.state_id, r.policy_id) for r in b.where("is_test").collect()}
    assert len(ta) == 11 and ta == tb
    assert sorted(p for _, p in ta) != list(range(11))


def test_folds_are_balanced(spark):
    f = split.assign_folds(keys_df(spark, 53), 5, 43)
    sizes = sorted(r["count"] for r in f.groupBy("fold").count().collect())
    assert sum(sizes) == 53 and sizes[-1] - sizes[0] <= 1 and len(sizes) == 5


def test_positions_span_partitions(spark):
    from shelterscope.operators.positions import ordered_positions

    rows = [(0, i % 50, i) for i in range(2000)] + [(1, 0, 0), (1, 0, 0)]
    df = spark.createDataFrame(rows, "g bigint, a bigint, b bigint").repartition(7)
    out = ordered_positions(df, ["g"], ["a", "b"], "pos", num_partitions=6).where("g = 0")
    got = [r.pos for r in out.orderBy("a", "b").collect()]
    assert got == list(range(1, 2001))


def test_hot_group_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from shelterscope.operators.positions import ordered_positions

    # One group holds almost every row, as one scenario can in real logs.
    rows = [(0, i, i % 13) for i in range(3000)] + [(g, 0, 0) for g in range(1, 6)]
    df = spark.createDataFrame(rows, "g bigint, a bigint, b bigint").repartition(5)
    out = ordered_positions(df, ["g"], ["a", "b"], "pos", num_partitions=8)
    hot = out.where("g = 0").withColumn("task", F.spark_partition_id())
    assert hot.select("task").distinct().count() >= 4
    assert sorted(r.pos for r in hot.collect()) == list(range(1, 3001))
    assert {r.pos for r in out.where("g > 0").collect()} == {1}


def test_positions_match_a_plain_sort(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from shelterscope.operators.positions import ordered_positions

    row = st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 1000))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=60, unique_by=lambda r: r[2]))
    def check(rows):
        df = spark.createDataFrame(rows, "g bigint, a bigint, b bigint")
        got = {r.b: r.pos for r in ordered_positions(df, ["g"], ["a", "b"], "pos", num_partitions=4).collect()}
        # Ascending order puts NULL first; b is unique, so the order is total.
        for g in {r[0] for r in rows}:
            ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
            assert [got[r[2]] for r in ordered] == list(range(1, len(ordered) + 1))

    check()
