-- Per policy: the ten links where vehicles lose the most time against the link's fastest traversal.
-- include: sources/scenario_runs.sql
crossed AS (
    SELECT DISTINCT h.policy_id, t.*
    FROM (SELECT src_file, vehID, linkID, seq, enterTime, leaveTime FROM trajectories) t
    JOIN run_health h ON t.src_file = h.src_file
    WHERE h.n_bad_rows = 0
),
free AS (SELECT linkID, min(leaveTime - enterTime) AS free_time FROM crossed GROUP BY ALL),
delays AS (
    SELECT c.policy_id, c.linkID, count(*) AS n_traversals, f.free_time,
           CAST(sum(c.leaveTime - c.enterTime - f.free_time) AS BIGINT) AS delay_total
    FROM crossed c JOIN free f USING (linkID) GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY policy_id ORDER BY delay_total DESC, linkID) AS INT) AS rank
    FROM delays
)
SELECT policy_id, rank, linkID, n_traversals, free_time, delay_total, delay_total / n_traversals AS delay_mean
FROM ranked WHERE rank <= 10
