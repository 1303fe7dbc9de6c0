-- Per vehicle of healthy counted runs: last seq, last link and the arrived flag.
-- include: sources/scenario_runs.sql
done AS (SELECT 1)
SELECT state_id, policy_id, vehID, max_seq AS last_seq, last_link, arrived FROM vehicles
