"""Hand-worked cases for the column expressions."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from shelterscope.functions.keys import clean_edge_id, edge_as_link, run_key
from shelterscope.functions.stats import entropy, gini, max_share


@pytest.mark.parametrize(
    "values, h, g, m",
    [
        ([1, 1, 1, 1, 1, 1], 1.791759, 0.0, 0.166667),
        ([6, 0, 0, 0, 0, 0], 0.0, 0.833333, 1.0),
        ([1, 2, 3, 0, 0, 0], 1.011404, 0.611111, 0.5),
        ([0, 0, 0, 0, 0, 0], 0.0, 0.0, 0.0),
    ],
)
def test_share_statistics(spark, values, h, g, m):
    df = spark.createDataFrame([(list(map(float, values)),)], "x array<double>")
    r = df.select(entropy(F.col("x")).alias("h"), gini(F.col("x")).alias("g"), max_share(F.col("x")).alias("m")).first()
    assert r.h == pytest.approx(h, abs=1e-6) and math.copysign(1, r.h) == 1
    assert r.g == pytest.approx(g, abs=1e-6)
    assert r.m == pytest.approx(m, abs=1e-6)


def test_gini_drops_nan_and_shifts_negative(spark):
    df = spark.createDataFrame([([-1.0, 0.0, 1.0, float("nan")],)], "x array<double>")
    assert df.select(gini(F.col("x"))).first()[0] == pytest.approx(0.444444, abs=1e-6)


def test_run_key_and_edge_cleaning(spark):
    names = [
        ("sim/b1/simrun_12_7_trajectory.csv", 12, 7),
        ("sim/b1/simrun_12_7_trajectory (1).csv", None, None),
        ("sim/b1/simrun_12_7_summary.xml", None, None),
        ("simrun_99999999999999999999_1_trajectory.csv", None, None),
    ]
    df = spark.createDataFrame([(n,) for n, _, _ in names], "src_file string")
    s, p = run_key("src_file")
    got = [(r.state_id, r.policy_id) for r in df.select(s.alias("state_id"), p.alias("policy_id")).collect()]
    assert got == [(a, b) for _, a, b in names]
    edges = spark.createDataFrame([(" 123.0 ",), ("123.000",), ("007",), ("gate-5",), ("45",)], "e string")
    rows = edges.select(clean_edge_id("e").alias("c")).select("c", edge_as_link("c").alias("l")).collect()
    assert [(r.c, r.l) for r in rows] == [("123", 123), ("123", 123), ("007", None), ("gate-5", None), ("45", 45)]


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext; records the folder it is given."""

    def __init__(self, master, conf):
        self.master, self.conf, self.folder = master, _Conf(conf), None

    def getCheckpointDir(self):
        return self.folder

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)


def test_checkpoint_folder_comes_from_the_session():
    from shelterscope.session import checkpoint_dir

    shared = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_dir(shared) == "hdfs:///shared/ckpt"
    # Without a shared folder, only a local session may use a temporary one.
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("spark://cluster:7077", {}))
    assert checkpoint_dir(_Session("local[2]", {})).startswith(tempfile.gettempdir())


def test_double_literals_in_sql_text(spark):
    from shelterscope.functions.stats import double_literal_sql, zero_if_missing_sql

    values = [0.5, -0.5, 1e-05, -3.25e17, 7.0, float("nan"), float("inf")]
    row = spark.range(1).select(*[F.expr(double_literal_sql(v)).alias(f"v{i}") for i, v in enumerate(values)]).first()
    assert [type(x) for x in row] == [float] * len(values)
    assert list(row)[:5] == values[:5] and math.isnan(row[5]) and row[6] == float("inf")
    df = spark.createDataFrame([(None,), (float("nan"),), (2.5,)], "`odd name` double")
    got = [r[0] for r in df.select(F.expr(zero_if_missing_sql("odd name"))).collect()]
    assert got == [0.0, 0.0, 2.5]


def test_string_literals_in_sql_text(spark):
    from shelterscope.functions.stats import string_literal_sql

    names = ["plain", "it's", "back\\slash", "quote\"d", "ünïcode"]
    row = spark.range(1).select(*[F.expr(string_literal_sql(n)).alias(f"s{i}") for i, n in enumerate(names)]).first()
    assert list(row) == names


def test_zero_filled_keeps_keys_and_zeroes_missing_features(spark):
    from shelterscope.functions.stats import zero_filled

    df = spark.createDataFrame(
        [(1, None, float("nan"), 3), (2, 1.5, 2.0, None)], "`key` bigint, `a b` double, `c``d` double, e bigint"
    )
    out = zero_filled(df, ["key"], ["a b", "c`d", "e"])
    assert out.columns == ["key", "a b", "c`d", "e"]
    assert dict(out.dtypes)["e"] == "double"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0.0, 0.0, 3.0), (2, 1.5, 2.0, 0.0)]
