"""Exact search against a full sort in plain Python."""

import math
import random

import pytest

from shelterscope.llm import top_k_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, queries, k):
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q in queries:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 8192])
def test_search_equals_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(top_k_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(top_k_search, "QUERY_ROWS", 2)
    rng = random.Random(2)
    values = lambda: [rng.randint(-8, 8) / 8 for _ in range(4)]
    common = values()
    rows = [(i, common if i % 3 == 0 else values(), 0) for i in range(60)]
    rows += [(100, None, 0), (101, [1.0, None, 0.0, 0.0], 0), (102, [math.nan] * 4, 0), (None, common, 0), (103, [1.0], 0), (104, [1e12] * 4, 0), (105, [], 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = top_k_search.top_k(df, df.where("vec_id % 10 = 0 OR vec_id > 100"), k=5, columns=3)
    queries = {i for i, *_ in rows if i is not None and (i % 10 == 0 or i > 100)}
    rows32 = [(r.vec_id, r.embedding, 0) for r in df.collect()]
    assert sorted(map(tuple, got.collect())) == plain(rows32, queries, 5)


def test_search_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0], 0), (1, [0.5], 0)], SCHEMA)
    assert [tuple(r) for r in top_k_search.top_k(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 512)]
    assert top_k_search.top_k(df.limit(0), df.limit(0)).count() == 0


def test_queries_are_not_gathered_on_the_driver(spark):
    df = spark.createDataFrame([(i, [i / 8, 1.0], 0) for i in range(50)], SCHEMA)
    found = top_k_search.top_k(df, df.where("vec_id % 10 = 0"), k=2)
    assert found.count() == 10
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
