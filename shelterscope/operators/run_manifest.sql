-- Every output file with its scenario key and status.
WITH keyed AS (
    SELECT src_file, written_at,
           CASE WHEN regexp_matches(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$')
                THEN TRY_CAST(regexp_extract(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$', 1) AS BIGINT) END AS state_id,
           CASE WHEN regexp_matches(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$')
                THEN TRY_CAST(regexp_extract(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$', 2) AS BIGINT) END AS policy_id
    FROM trajectory_files
),
ranked AS (
    SELECT *, CASE WHEN state_id IS NOT NULL THEN
              row_number() OVER (PARTITION BY state_id, policy_id ORDER BY written_at DESC, src_file DESC) END AS version
    FROM keyed
),
counts AS (
    SELECT src_file, count(*) AS n_rows,
           count_if(enterTime IS NULL OR leaveTime IS NULL) AS n_bad_rows
    FROM trajectories GROUP BY 1
)
SELECT r.src_file, r.state_id, r.policy_id, r.written_at,
       CASE WHEN r.state_id IS NULL THEN 'ignored'
            WHEN r.version > 1 THEN 'superseded'
            WHEN coalesce(c.n_rows, 0) = 0 THEN 'empty'
            WHEN coalesce(c.n_bad_rows, 0) > 0 THEN 'failed'
            ELSE 'used' END AS status,
       coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_bad_rows, 0) AS n_bad_rows
FROM ranked r LEFT JOIN counts c USING (src_file)
