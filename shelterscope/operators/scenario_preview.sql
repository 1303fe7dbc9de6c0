-- The first five scenarios with a counted file, in key order.
-- include: operators/scenario_metrics_cte.sql
done AS (SELECT 1)
SELECT state_id, policy_id, n_evac_arrived, arrival_rate, tt_mean, links_mean
FROM metrics WHERE src_file IS NOT NULL
ORDER BY state_id, policy_id LIMIT 5
