-- Rows of counted, healthy runs keyed by scenario.
-- include: sources/scenario_runs.sql
done AS (SELECT 1)
SELECT h.state_id, h.policy_id, t.vehID, t.linkID, t.seq, t.enterTime, t.leaveTime, t.src_file
FROM trajectories t JOIN run_health h ON t.src_file = h.src_file
WHERE h.n_bad_rows = 0
