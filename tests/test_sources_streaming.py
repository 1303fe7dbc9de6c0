"""Raw CSV logs, table writers, the incremental refresh and the metrics stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelterscope.functions.keys import run_key
from shelterscope.operators import validation
from shelterscope.operators.scenario import metrics_from_logs, scenario_metrics
from shelterscope.sources.logs import NoLogsError, read_log_manifest, read_trajectory_logs
from shelterscope.sources.sinks import write_runs
from shelterscope.sources.tables import read_table
from shelterscope.streaming.refresh import current_version, refresh_metrics, stored_metrics
from shelterscope.streaming.scenario_stream import run_metrics_stream, streamed_metrics

from tables import data_dir, normalized


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_logs_bind_columns_by_header(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    # Made-up simulator logs: a BOM and CRLF, another column order, a header-only
    # file, a value that is not a number, and a header missing a column.
    _write(f"{root}/a/simrun_0_0_trajectory.csv", "﻿vehID,linkID,seq,enterTime,leaveTime\r\n1,11,0,0,5\r\n1,12,1,5,9\r\n")
    _write(f"{root}/a/simrun_0_1_trajectory.csv", "seq,leaveTime,vehID,enterTime,linkID\n0,7,2,3,21\n")
    _write(f"{root}/a/simrun_0_2_trajectory.csv", "vehID,linkID,seq,enterTime,leaveTime\n")
    _write(f"{root}/b/simrun_0_3_trajectory.csv", "vehID,linkID,seq,enterTime,leaveTime\n3,x1,0,0,1\n")
    _write(f"{root}/b/simrun_0_4_trajectory.csv", "vehID,linkID,seq,enterTime\n4,41,0,0\n")
    rows, problems = read_trajectory_logs(spark, root)
    got = sorted((os.path.basename(r.src_file), r.vehID, r.linkID, r.seq, r.enterTime, r.leaveTime) for r in rows.collect())
    assert got == [
        ("simrun_0_0_trajectory.csv", 1, 11, 0, 0, 5),
        ("simrun_0_0_trajectory.csv", 1, 12, 1, 5, 9),
        ("simrun_0_1_trajectory.csv", 2, 21, 0, 3, 7),
        ("simrun_0_3_trajectory.csv", 3, None, 0, 0, 1),
    ]
    reasons = {os.path.basename(r.src_file): r.reason for r in problems.collect()}
    assert set(reasons) == {"simrun_0_3_trajectory.csv", "simrun_0_4_trajectory.csv"}
    assert "leaveTime" in reasons["simrun_0_4_trajectory.csv"]
    manifest = read_log_manifest(spark, root, "*.csv")
    assert manifest.count() == 5
    # The header-only file is listed and so becomes an empty run downstream.
    assert manifest.where(F.col("src_file").endswith("simrun_0_2_trajectory.csv")).count() == 1


def test_logs_of_any_width_and_without_header(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    # Made-up logs: the columns stand after 16 others, and two files lack what a log needs.
    extra = ",".join(f"x{i}" for i in range(16))
    texts = ",".join(['"a,b"'] * 16)
    _write(f"{root}/simrun_1_0_trajectory.csv", f"{extra},vehID,linkID,seq,enterTime,leaveTime\n{texts},1,2,3,4,5\n")
    _write(f"{root}/simrun_1_1_trajectory.csv", "linkID,seq,enterTime,leaveTime\n1,2,3,4\n")
    _write(f"{root}/simrun_1_2_trajectory.csv", "1,2,3,4,5\n")
    rows, problems = read_trajectory_logs(spark, root)
    assert [tuple(r)[1:] for r in rows.collect()] == [(1, 2, 3, 4, 5)]
    reasons = {os.path.basename(r.src_file)[:10]: r.reason for r in problems.collect()}
    assert set(reasons) == {"simrun_1_1", "simrun_1_2"} and "vehID" in reasons["simrun_1_1"]


def test_lines_are_parsed_once_for_rows_and_problems(spark):
    root = tempfile.mkdtemp(prefix="logs-") + "/sim out"
    head = "vehID,linkID,seq,enterTime,leaveTime\n"
    # Made-up logs: a repeated row, an empty cell, no columns at all.
    _write(f"{root}/a/simrun_1_0_trajectory.csv", head + "1,2,3,4,5\n1,2,3,4,5\n")
    _write(f"{root}/a/simrun_1_1_trajectory.csv", head + "1,2,3,,5\n1,2,3,4,5\n")
    _write(f"{root}/simrun_1_2_trajectory.csv", "1,2,3,4,5\n")
    rows, problems = read_trajectory_logs(spark, root, below_root=True)
    assert not [f for f in rows.inputFiles() + problems.inputFiles() if f.endswith(".csv")]
    assert sorted((r.src_file, r.enterTime or 0) for r in rows.collect()) == [
        ("a/simrun_1_0_trajectory.csv", 4), ("a/simrun_1_0_trajectory.csv", 4),
        ("a/simrun_1_1_trajectory.csv", 0), ("a/simrun_1_1_trajectory.csv", 4),
    ]
    reasons = {r.src_file: r.reason for r in problems.collect()}
    assert reasons == {
        "a/simrun_1_1_trajectory.csv": "1 rows with a value that is no whole number",
        "simrun_1_2_trajectory.csv": "header lacks columns: vehID, linkID, seq, enterTime, leaveTime",
    }


def test_metrics_from_four_kinds_of_log(spark):
    root = tempfile.mkdtemp(prefix="logs-") + "/sim out"
    head = "vehID,linkID,seq,enterTime,leaveTime\n"
    # Made-up logs: a rerun counts instead of its first run, one value is no number, a column is missing.
    logs = {
        "a/simrun_1_1_trajectory.csv": head + "1,7,0,0,9\n",
        "b/simrun_1_1_trajectory.csv": "note,leaveTime,enterTime,seq,linkID,vehID\nx,5,0,0,3,1\n,9,5,1,7,1\n,4,2,0,3,2\n",
        "a/simrun_1_2_trajectory.csv": head + "1,7,0,0,9\n2,7,0,1.5,9\n",
        "a/simrun_1_3_trajectory.csv": "vehID,linkID,seq,enterTime\n",
        "a/simrun_2_1_trajectory.csv": head,
        "a/simrun_2_2_trajectory.csv": head + "1,7,0,,9\n",
        "a/simrun_2_3_trajectory.csv": "",
    }
    for name, text in logs.items():
        _write(f"{root}/{name}", text)
    listed = [(n, dt.datetime(2026, 1, 1 + (n[0] == "b"))) for n in [*logs, "a/simrun_3_1_trajectory.csv", "a/notes.txt"]]
    files = spark.createDataFrame([(n, 1, t) for n, t in listed], "src_file string, n_bytes long, written_at timestamp")
    edges = spark.createDataFrame([(0, "north", 5, "7")], "shelter_id long, shelter_name string, capacity_vehicles long, edge_id string")
    states = spark.createDataFrame([(1, 4), (2, 4), (3, 4)], "state_id long, N_total long")
    policies = spark.createDataFrame([(1,), (2,), (3,)], "policy_id long")
    got = {(r.state_id, r.policy_id): r for r in metrics_from_logs(root, files, edges, states, policies).collect()}
    assert len(got) == 9
    good = got[1, 1]
    assert (good.src_file, good.n_evac_arrived, good.arrival_rate, good.tt_mean, good.links_mean) == (
        "b/simrun_1_1_trajectory.csv", 1, 0.25, 9.0, 2.0
    )
    empty = got[2, 1]
    assert (empty.n_evac_arrived, empty.error, empty.tt_mean) == (0, None, None)
    reasons = {(1, 2): "whole number", (1, 3): "leaveTime", (2, 2): "whole number", (2, 3): "empty", (3, 1): "missing or empty"}
    for key, reason in reasons.items():
        assert reason in got[key].error and got[key].n_evac_vehicles == 4
        assert got[key].n_evac_arrived is None and got[key].src_file is not None
    assert got[3, 2].src_file is None and got[3, 2].n_evac_vehicles is None
    with pytest.raises(NoLogsError):
        metrics_from_logs(root, files.where("src_file = 'a/notes.txt'"), edges, states, policies)


def test_write_runs_replaces_only_written_scenarios(spark):
    out = tempfile.mkdtemp(prefix="runs-") + "/t"
    schema = "state_id bigint, policy_id bigint, vehID bigint"
    write_runs(spark.createDataFrame([(0, 0, 1), (0, 1, 2)], schema), out, order=["vehID"])
    write_runs(spark.createDataFrame([(0, 1, 3)], schema), out, order=["vehID"])
    got = sorted((r.state_id, r.policy_id, r.vehID) for r in spark.read.parquet(out).collect())
    assert got == [(0, 0, 1), (0, 1, 3)]


def _split_inputs(spark, folder, cut):
    traj = read_table(spark, folder, "trajectories")
    files = read_table(spark, folder, "trajectory_files")
    return traj, files, files.where(F.col("written_at") < F.lit(cut))


def test_refresh_touches_only_changed_scenarios(spark):
    folder = data_dir("sf0.01")
    traj, files, early = _split_inputs(spark, folder, dt.datetime(2026, 5, 9))
    edges, states, policies = (read_table(spark, folder, t) for t in ["shelter_edges", "demand_states", "shelter_policies"])
    state = tempfile.mkdtemp(prefix="refresh-")
    first = refresh_metrics(state, traj, early, edges, states, policies)
    assert first.version == 1 and first.changed == 80
    second = refresh_metrics(state, traj, files, edges, states, policies)
    assert second.version == 2 and 0 < second.changed < 80
    expected = scenario_metrics(traj, files, edges, states, policies)
    assert normalized(stored_metrics(spark, state).collect()) == normalized(expected.collect())
    # Nothing new: no new version.
    assert refresh_metrics(state, traj, files, edges, states, policies).version == 2
    # A run that wrote a version but never committed it is ignored and redone.
    stored_metrics(spark, state).limit(1).write.mode("overwrite").parquet(f"{state}/metrics/v=3")
    assert current_version(spark, state) == 2


def test_stream_in_several_batches_equals_batch_metrics(spark):
    folder = data_dir("sf0.01")
    traj = read_table(spark, folder, "trajectories")
    files = read_table(spark, folder, "trajectory_files")
    src = tempfile.mkdtemp(prefix="stream-src-")
    # Land the inputs as three files each, ordered by write time.
    ranked = files.withColumn("_b", F.ntile(3).over(Window.orderBy("written_at")))
    for b in (1, 2, 3):
        part = ranked.where(F.col("_b") == b).drop("_b")
        part.coalesce(1).write.parquet(f"{src}/files/part{b}")
        traj.join(part.select("src_file"), "src_file", "left_semi").coalesce(1).write.parquet(f"{src}/rows/part{b}")
    edges, states, policies = (read_table(spark, folder, t) for t in ["shelter_edges", "demand_states", "shelter_policies"])
    state = tempfile.mkdtemp(prefix="stream-state-")
    run_metrics_stream(
        spark, f"{src}/rows/*/*.parquet", f"{src}/files/*/*.parquet", edges, states, policies,
        state, f"{state}/_checkpoint", max_files_per_trigger=1,
    )
    expected = scenario_metrics(traj, files, edges, states, policies)
    assert normalized(streamed_metrics(spark, state).collect()) == normalized(expected.collect())
    assert current_version(spark, f"{state}/gold") >= 2


def test_stream_stores_rows_unsorted_and_reads_folders_per_scenario(spark):
    folder = data_dir("sf0.001")
    names = ["trajectories", "trajectory_files", "shelter_edges", "demand_states", "shelter_policies"]
    traj, files, *others = (read_table(spark, folder, t) for t in names)
    src, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    run = lambda: run_metrics_stream(
        spark, f"{src}/rows/*/*.parquet", f"{src}/files/*.parquet", *others, state, f"{state}/_checkpoint"
    )
    files.coalesce(1).write.parquet(f"{src}/files")
    traj.where("vehID % 2 = 0").coalesce(1).write.parquet(f"{src}/rows/1")
    run()
    first = f"{state}/bronze/rows/batch=0"
    assert not [d for d in os.listdir(first) if os.path.isdir(f"{first}/{d}")]
    # The first batch as older versions stored it; names without a scenario are in a folder of their own.
    state_id, policy_id = run_key("src_file")
    keyed = traj.where("vehID % 2 = 0").withColumns({"state_id": state_id, "policy_id": policy_id})
    keyed.write.mode("overwrite").partitionBy("state_id", "policy_id").parquet(first)
    traj.where("vehID % 2 = 1").coalesce(1).write.parquet(f"{src}/rows/2")
    run()
    expected = scenario_metrics(traj, files, *others)
    assert normalized(streamed_metrics(spark, state).collect()) == normalized(expected.collect())


def test_refresh_follows_late_rows_edges_and_fleet_sizes(spark):
    folder = data_dir("sf0.001")
    names = ["trajectories", "trajectory_files", "shelter_edges", "demand_states", "shelter_policies"]
    traj, files, edges, states, policies = (read_table(spark, folder, t) for t in names)
    state = tempfile.mkdtemp(prefix="refresh-")
    steps = [
        (traj.where("vehID % 2 = 0"), files, edges, states, policies),
        (traj, files, edges, states, policies),
        (traj, files, edges.where("shelter_id <> 0"), states, policies),
        (traj, files, edges.where("shelter_id <> 0"), states.withColumn("N_total", F.col("N_total") + 10), policies),
    ]
    for n, inputs in enumerate(steps, 1):
        assert refresh_metrics(state, *inputs).version == n
        assert normalized(stored_metrics(spark, state).collect()) == normalized(scenario_metrics(*inputs).collect())


def test_stream_accepts_the_manifest_before_any_row(spark):
    folder = data_dir("sf0.001")
    names = ["trajectories", "trajectory_files", "shelter_edges", "demand_states", "shelter_policies"]
    traj, files, *others = (read_table(spark, folder, t) for t in names)
    src, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    files.coalesce(1).write.parquet(f"{src}/files")
    run = lambda: run_metrics_stream(
        spark, f"{src}/rows/*.parquet", f"{src}/files/*.parquet", *others, state, f"{state}/_checkpoint"
    )
    run()
    traj.coalesce(1).write.parquet(f"{src}/rows")
    run()
    expected = scenario_metrics(traj, files, *others)
    assert normalized(streamed_metrics(spark, state).collect()) == normalized(expected.collect())


def test_job_stops_on_a_table_without_a_required_column(spark):
    from shelterscope import jobs
    from shelterscope.sources.tables import MissingColumnsError

    folder = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, data_dir("sf0.001"), "shelter_edges").drop("edge_id").write.parquet(f"{folder}/shelter_edges.parquet")
    with pytest.raises(MissingColumnsError, match="edge_id"):
        jobs.terminal_links(spark, folder)


def test_require_valid_stops_on_missing_column(spark):
    report = validation.column_report(
        spark.createDataFrame([(None, 1)], "state_id bigint, other bigint"), "zone_allocations"
    )
    with pytest.raises(validation.InvalidInputError, match="policy_id: missing"):
        validation.require_valid(report)


def test_exports_write_one_folder_per_scenario(spark):
    from shelterscope import jobs

    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="export-")
    jobs.export_sorted_runs(spark, folder, f"{out}/sorted")
    back = spark.read.parquet(f"{out}/sorted")
    expected = jobs.sort_scenario_runs(spark, folder)
    assert back.count() == expected.count()
    scenarios = {(r.state_id, r.policy_id) for r in expected.select("state_id", "policy_id").distinct().collect()}
    dirs = {d for d in os.listdir(f"{out}/sorted") if d.startswith("state_id=")}
    assert len(dirs) == len({s for s, _ in scenarios})
    # Within each written file, rows follow route order.
    for root, _, names in os.walk(f"{out}/sorted"):
        for n in names:
            if n.endswith(".parquet"):
                pos = [r.route_pos for r in spark.read.parquet(os.path.join(root, n)).collect()]
                assert pos == sorted(pos)
    jobs.export_ingested(spark, folder, f"{out}/ingested", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/ingested").count() == jobs.ingest_trajectories(spark, folder).count()
    q = spark.read.parquet(f"{out}/quarantine").collect()
    assert all(r.reason.endswith("NULL enterTime or leaveTime") for r in q)
