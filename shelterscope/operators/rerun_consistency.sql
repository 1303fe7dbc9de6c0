-- Counted run against the run written just before it, for keys with two or more files.
WITH keyed AS (
    SELECT src_file, written_at,
           TRY_CAST(regexp_extract(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$', 1) AS BIGINT) AS state_id,
           TRY_CAST(regexp_extract(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$', 2) AS BIGINT) AS policy_id
    FROM trajectory_files
    WHERE regexp_matches(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state_id, policy_id ORDER BY written_at DESC, src_file DESC) AS version
    FROM keyed WHERE state_id IS NOT NULL AND policy_id IS NOT NULL
),
pair AS (
    SELECT * FROM ranked WHERE version <= 2
      AND (state_id, policy_id) IN (SELECT (state_id, policy_id) FROM ranked WHERE version = 2)
),
edge_ids AS (
    SELECT DISTINCT regexp_replace(trim(edge_id), '^(-?\d+)\.0+$', '\1') AS edge_id
    FROM shelter_edges WHERE edge_id IS NOT NULL
),
last_rows AS (
    SELECT src_file, vehID, linkID AS last_link
    FROM (SELECT t.*, row_number() OVER (PARTITION BY t.src_file, t.vehID
                                         ORDER BY seq DESC, enterTime DESC, linkID DESC) AS rn
          FROM trajectories t WHERE t.src_file IN (SELECT src_file FROM pair))
    WHERE rn = 1
),
per_file AS (
    SELECT p.src_file,
           (SELECT count(*) FROM trajectories t WHERE t.src_file = p.src_file) AS n_rows,
           (SELECT count(*) FROM trajectories t WHERE t.src_file = p.src_file
              AND (t.enterTime IS NULL OR t.leaveTime IS NULL)) AS n_bad,
           (SELECT count(*) FROM last_rows l WHERE l.src_file = p.src_file
              AND CAST(l.last_link AS VARCHAR) IN (SELECT edge_id FROM edge_ids)) AS n_arrived
    FROM pair p
),
state AS (
    SELECT p.state_id, p.policy_id, p.version, p.src_file, f.n_bad > 0 AS failed,
           CASE WHEN f.n_bad = 0 AND f.n_rows > 0 THEN f.n_arrived END AS arrived
    FROM pair p JOIN per_file f USING (src_file)
)
SELECT c.state_id, c.policy_id, c.src_file AS counted_file, p.src_file AS previous_file,
       c.arrived AS counted_arrived, p.arrived AS previous_arrived,
       c.failed AS counted_failed, p.failed AS previous_failed
FROM state c JOIN state p ON c.state_id = p.state_id AND c.policy_id = p.policy_id
WHERE c.version = 1 AND p.version = 2
