-- Every row of each arrived vehicle of a healthy counted run.
-- include: sources/scenario_runs.sql
done AS (SELECT 1)
SELECT r.state_id, r.policy_id, r.vehID, r.linkID, r.seq, r.enterTime, r.leaveTime
FROM healthy_rows r JOIN vehicles v USING (state_id, policy_id, vehID)
WHERE v.arrived
