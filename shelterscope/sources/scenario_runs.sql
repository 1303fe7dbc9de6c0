-- Shared CTEs: counted run per scenario key, failed runs, cleaned shelter edges,
-- per-vehicle summaries of healthy counted runs and the arrived flag.
WITH
keyed_files AS (
    SELECT src_file, written_at,
           TRY_CAST(regexp_extract(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$', 1) AS BIGINT) AS state_id,
           TRY_CAST(regexp_extract(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$', 2) AS BIGINT) AS policy_id
    FROM trajectory_files
    WHERE regexp_matches(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$')
),
counted AS (
    SELECT state_id, policy_id, src_file
    FROM (SELECT *, row_number() OVER (PARTITION BY state_id, policy_id
                                       ORDER BY written_at DESC, src_file DESC) AS rn
          FROM keyed_files WHERE state_id IS NOT NULL AND policy_id IS NOT NULL)
    WHERE rn = 1
),
run_health AS (
    SELECT c.state_id, c.policy_id, c.src_file,
           count(t.src_file) AS n_rows,
           count_if(t.src_file IS NOT NULL AND (t.enterTime IS NULL OR t.leaveTime IS NULL)) AS n_bad_rows
    FROM counted c LEFT JOIN trajectories t ON t.src_file = c.src_file
    GROUP BY ALL
),
edge_ids AS (
    SELECT DISTINCT regexp_replace(trim(edge_id), '^(-?\d+)\.0+$', '\1') AS edge_id
    FROM shelter_edges WHERE edge_id IS NOT NULL
),
healthy_rows AS (
    SELECT h.state_id, h.policy_id, t.vehID, t.linkID, t.seq, t.enterTime, t.leaveTime
    FROM trajectories t JOIN run_health h ON t.src_file = h.src_file
    WHERE h.n_bad_rows = 0
),
last_rows AS (
    SELECT state_id, policy_id, vehID, linkID AS last_link
    FROM (SELECT *, row_number() OVER (PARTITION BY state_id, policy_id, vehID
                                       ORDER BY seq DESC, enterTime DESC, linkID DESC) AS rn
          FROM healthy_rows)
    WHERE rn = 1
),
vehicles AS (
    SELECT v.*, l.last_link,
           CAST(l.last_link AS VARCHAR) IN (SELECT edge_id FROM edge_ids) AS arrived
    FROM (SELECT state_id, policy_id, vehID,
                 min(enterTime) AS depart, max(leaveTime) AS arrive,
                 count(*) AS links, max(seq) AS max_seq
          FROM healthy_rows GROUP BY ALL) v
    JOIN last_rows l USING (state_id, policy_id, vehID)
),
