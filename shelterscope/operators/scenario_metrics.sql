-- Per-scenario metrics on the full state x policy grid.
-- include: operators/scenario_metrics_cte.sql
final AS (SELECT 1)
SELECT state_id, policy_id, n_evac_vehicles, n_evac_arrived, arrival_rate,
       tt_mean, tt_median, tt_p90, tt_max, tt_min, depart_mean, arrive_mean, arrive_p90,
       links_mean, links_p90, maxseq_mean, maxseq_p90, src_file,
       CASE WHEN failed THEN printf('failed run: %d rows with NULL enterTime or leaveTime', n_bad_rows) END AS error
FROM metrics
