"""Link loads of a small made-up run."""

import datetime as dt

from pyspark.sql import functions as F

from shelterscope.operators.congestion import peak_link_load, policy_bottlenecks


LOG = "src_file string, vehID long, linkID long, seq long, enterTime long, leaveTime long"


def tables(spark, rows):
    names = sorted({r[0] for r in rows})
    manifest = "src_file string, n_bytes long, written_at timestamp"
    return spark.createDataFrame(rows, LOG), spark.createDataFrame([(f, 1, dt.datetime(2026, 1, 1)) for f in names], manifest)


def test_link_loads_shuffle_the_rows_once(spark):
    rows = [("simrun_1_2_trajectory.csv", v, 5, 0, v, v + 3) for v in range(9)]
    plan = peak_link_load(*tables(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert len([x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "linkID" in x]) == 1


def test_repeated_rows_lose_no_time_twice(spark):
    f, g = "simrun_1_2_trajectory.csv", "simrun_2_2_trajectory.csv"
    rows = [(f, 1, 5, 0, 0, 10), (f, 1, 5, 0, 0, 10), (g, 1, 5, 0, 0, 10), (g, 2, 5, 0, 0, 4)]
    found = policy_bottlenecks(*tables(spark, rows))
    assert [tuple(r) for r in found.collect()] == [(2, 1, 5, 3, 4, 12, 4.0)]
    # Repeated rows are looked for after the shuffle, where a partition bounds the memory it takes.
    plan = policy_bottlenecks(*tables(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "vehID" in x]


def test_peak_of_vehicles_on_a_link(spark):
    f = "simrun_1_2_trajectory.csv"
    rows = [
        (f, 1, 5, 0, 0, 10), (f, 1, 5, 0, 0, 10), (f, 1, 5, 2, 5, 12),  # repeated and overlapping: one vehicle until 12
        (f, 2, 5, 0, 12, 20),  # enters as vehicle 1 leaves
        (f, 3, 5, 0, 15, 18), (f, 4, 5, 0, 19, 30),
        (f, 5, 6, 0, 7, 7),  # on the link for no time
    ]
    traj = spark.createDataFrame(rows, "src_file string, vehID long, linkID long, seq long, enterTime long, leaveTime long")
    files = spark.createDataFrame([(f, 1, dt.datetime(2026, 1, 1))], "src_file string, n_bytes long, written_at timestamp")
    assert [tuple(r) for r in peak_link_load(traj, files).collect()] == [(1, 2, 5, 2, 15, 4)]


def test_link_loads_without_ids_and_at_shared_seconds(spark):
    f = "simrun_1_2_trajectory.csv"
    rows = [
        (f, 1, None, 0, 0, 5), (f, None, None, 0, 2, 6), (f, None, None, 0, 2, 6),  # vehicles without a number count as one
        (f, 1, 7, 0, 0, 4), (f, 2, 7, 0, 0, 4), (f, 3, 7, 0, 4, 9), (f, 4, 7, 0, 4, 9),  # two leave as two enter
    ]
    found = peak_link_load(*tables(spark, rows))
    assert {tuple(r) for r in found.collect()} == {(1, 2, None, 2, 2, 2), (1, 2, 7, 2, 0, 4)}
    # Changes are summed up in the order of seconds alone, with no table of all seconds in memory.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "HashAggregate(keys=" in x and "second" in x.partition("functions=")[0]]
    assert peak_link_load(*tables(spark, rows[:1])).where("linkID > 0").count() == 0


def test_link_loads_take_more_partitions_for_larger_logs(spark):
    traj, files = tables(spark, [("simrun_1_2_trajectory.csv", 1, 5, 0, 0, 3)])
    for size, partitions in ((F.lit(8_000_000_000), 500), (F.lit(None).cast("long"), spark.sparkContext.defaultParallelism)):
        plan = peak_link_load(traj, files.withColumn("n_bytes", size))._jdf.queryExecution().executedPlan().toString()
        dealt = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "linkID" in x]
        assert len(dealt) == 1 and f", {partitions})" in dealt[0]
