"""Scenario metrics against DuckDB SQL over the same tables, and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from shelterscope import jobs
from shelterscope.operators import scenario
from shelterscope.reference_sql import sql_text

from tables import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    d = data_dir(folder)
    expected = duck(d).execute(sql_text("operators/scenario_metrics.sql")).fetchall()
    assert_same_rows(jobs.scenario_metrics(spark, d), expected)


def test_columns(spark):
    df = jobs.scenario_metrics(spark, data_dir("sf0.001"))
    assert df.columns == scenario.METRIC_COLUMNS
    types = dict(df.dtypes)
    assert types["n_evac_arrived"] == "bigint" and types["tt_p90"] == "double"


def _files(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [Row(src_file=f, n_bytes=n, written_at=dt.datetime(2026, 1, 1, h)) for f, n, h in rows],
        "src_file string, n_bytes bigint, written_at timestamp",
    )


def _traj(spark, rows):
    return spark.createDataFrame(
        rows, "src_file string, vehID bigint, linkID bigint, seq bigint, enterTime bigint, leaveTime bigint"
    )


def test_absent_empty_failed_and_percentiles(spark):
    ok = "run/simrun_0_0_trajectory.csv"
    empty = "run/simrun_0_1_trajectory.csv"
    bad = "run/simrun_0_2_trajectory.csv"
    files = _files(spark, [(ok, 10, 1), (empty, 1, 1), (bad, 10, 1)])
    # Made-up runs: four arrived vehicles with travel times 10, 20, 40, 100 end
    # on link 9; vehicle 5 only passes link 9; the third run has a NULL time.
    rows = [
        (ok, 1, 9, 0, 0, 10),
        (ok, 2, 9, 0, 0, 20),
        (ok, 3, 9, 0, 0, 40),
        (ok, 4, 9, 0, 0, 100),
        (ok, 5, 9, 0, 0, 5),
        (ok, 5, 7, 1, 5, 6),
        (bad, 1, 9, 0, None, 4),
    ]
    traj = _traj(spark, rows)
    edges = spark.createDataFrame([(0, "9.0", "A", 1)], "shelter_id bigint, edge_id string, shelter_name string, capacity_vehicles bigint")
    states = spark.createDataFrame([(0, 10)], "state_id bigint, N_total bigint")
    policies = spark.createDataFrame([(0,), (1,), (2,), (3,)], "policy_id bigint")
    out = {r.policy_id: r for r in scenario.scenario_metrics(traj, files, edges, states, policies).collect()}
    r = out[0]
    assert (r.n_evac_arrived, r.arrival_rate) == (4, 0.4)
    assert (r.tt_mean, r.tt_median, r.tt_p90, r.tt_min, r.tt_max) == (42.5, 30.0, 82.0, 10.0, 100.0)
    assert r.error is None and r.src_file == ok
    e = out[1]
    assert (e.n_evac_vehicles, e.n_evac_arrived, e.arrival_rate, e.tt_mean) == (10, 0, 0.0, None)
    f = out[2]
    assert f.n_evac_vehicles == 10 and f.n_evac_arrived is None and f.error and f.src_file == bad
    a = out[3]
    assert all(a[c] is None for c in scenario.METRIC_COLUMNS[2:])


def test_grid_is_every_state_with_every_policy(spark):
    states = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "state_id bigint, N_total bigint")
    # Policy 7 is listed twice; the grid still has one row per pair.
    policies = spark.createDataFrame([(5,), (7,), (7,), (9,), (11,)], "policy_id bigint")
    expected = sorted((s, n, p) for s, n in [(1, 10), (2, 20), (3, 30)] for p in [5, 7, 9, 11])
    as_array = scenario.scenario_grid(states, policies)
    in_buckets = scenario.scenario_grid(states, policies, max_array=2)
    for grid in (as_array, in_buckets):
        assert sorted(tuple(r) for r in grid.collect()) == expected
    assert scenario.scenario_grid(states, policies.limit(0)).count() == 0
