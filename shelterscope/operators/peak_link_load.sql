-- Per scenario and link: the most vehicles on it at one second, the first such second, and all its vehicles.
-- include: sources/scenario_runs.sql
stays AS (
    SELECT h.state_id, h.policy_id, t.linkID, t.vehID, t.enterTime, t.leaveTime
    FROM trajectories t JOIN run_health h ON t.src_file = h.src_file
    WHERE h.n_bad_rows = 0 AND t.leaveTime > t.enterTime
),
moments AS (SELECT DISTINCT state_id, policy_id, linkID, enterTime AS second FROM stays),
loads AS (
    SELECT m.*, count(DISTINCT s.vehID) AS vehicles
    FROM moments m JOIN stays s USING (state_id, policy_id, linkID)
    WHERE s.enterTime <= m.second AND m.second < s.leaveTime
    GROUP BY ALL
),
peaks AS (
    SELECT state_id, policy_id, linkID, max(vehicles) AS peak_vehicles, arg_max(second, (vehicles, -second)) AS peak_at
    FROM loads GROUP BY ALL
),
totals AS (SELECT state_id, policy_id, linkID, count(DISTINCT vehID) AS n_vehicles FROM stays GROUP BY ALL)
SELECT state_id, policy_id, linkID, peak_vehicles, peak_at, n_vehicles
FROM peaks JOIN totals USING (state_id, policy_id, linkID)
