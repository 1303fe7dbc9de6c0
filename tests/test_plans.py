"""Physical-plan checks of the trajectory jobs: pushdown, pruning, hash aggregation, no Python."""

from __future__ import annotations

import re

from shelterscope import jobs

from tables import data_dir


def _spark_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_flagship_plan(spark):
    plan = _spark_plan(jobs.scenario_metrics(spark, data_dir("sf0.01")))
    # Failed runs are found by a scan whose NULL filter reaches Parquet.
    assert "PushedFilters: [Or(IsNull(enterTime),IsNull(leaveTime))" in plan
    # The per-vehicle aggregate is a hash aggregate on long keys (no sort of all rows).
    assert re.search(r"HashAggregate\(keys=\[state_id#\d+L, policy_id#\d+L, vehID#\d+L\]", plan)
    assert not re.search(r"SortAggregate\(key=\[state_id#\d+L, policy_id#\d+L, vehID", plan)
    # The trajectory scan reads the six logged columns only.
    assert "ReadSchema: struct<src_file:string,vehID:bigint,linkID:bigint,seq:bigint,enterTime:bigint,leaveTime:bigint>" in plan
    # No Python evaluation in the table pipeline.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_chosen_files_are_broadcast_into_the_scan(spark):
    plan = _spark_plan(jobs.vehicle_trips(spark, data_dir("sf0.01")))
    assert re.search(r"BroadcastHashJoin \[src_file#\d+\], \[src_file#\d+\], Inner", plan)
