-- Rows of healthy counted runs with their 1-based position in route order.
-- include: sources/scenario_runs.sql
done AS (SELECT 1)
SELECT state_id, policy_id,
       row_number() OVER (PARTITION BY state_id, policy_id
                          ORDER BY vehID, seq, enterTime, linkID, leaveTime) AS route_pos,
       vehID, linkID, seq, enterTime, leaveTime
FROM healthy_rows
