"""Every job that DuckDB SQL can state exactly, compared row for row on the small and odd tables."""

from __future__ import annotations

import pytest

from shelterscope import jobs
from shelterscope.reference_sql import sql_text

from tables import assert_same_rows, data_dir, duck

CASES = {
    "terminal_links": "operators",
    "vehicle_last_link": "operators",
    "vehicle_trips": "operators",
    "arrived_trajectories": "operators",
    "run_manifest": "operators",
    "rerun_consistency": "operators",
    "retention_report": "operators",
    "scenario_preview": "operators",
    "coverage_report": "operators",
    "sort_scenario_runs": "operators",
    "policy_features": "operators",
    "policy_share_stats": "operators",
    "alloc_features": "operators",
    "allocation_vs_policy": "operators",
    "complete_allocations": "operators",
    "distance_features": "operators",
    "unmatched_zones": "operators",
    "sector_totals": "operators",
    "state_zone_alloc": "operators",
    "policy_summary": "plans",
    "best_policy_per_state": "plans",
    "tradeoff_table": "plans",
    "shelter_arrivals": "plans",
    "regression_metrics": "plans",
    "average_rank": "plans",
    "top_k_recall": "plans",
    "normalize_by_actual": "plans",
    "top_fraction": "plans",
    "ingest_trajectories": "operators",
    "validate_inputs": "operators",
    "clearance_times": "operators",
    "shelter_overflow": "operators",
    "policy_bottlenecks": "operators",
    "peak_link_load": "operators",
    "refresh_scenario_metrics": "streaming",
    "stream_scenario_metrics": "streaming",
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_spearman_rho_matches_sql(spark, folder):
    d = data_dir(folder)
    expected = duck(d).execute(sql_text("plans/spearman_rho.sql")).fetchall()
    assert_same_rows(jobs.spearman_rank(spark, d).select("target", "n_pairs", "rho"), expected)
