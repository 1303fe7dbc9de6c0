-- Per policy: outcomes over its counted, non-failed scenarios.
-- include: operators/scenario_metrics_cte.sql
done AS (SELECT 1)
SELECT policy_id, count(*) AS n_scenarios, avg(arrival_rate) AS mean_arrival_rate,
       avg(tt_mean) AS mean_tt_mean, avg(links_mean) AS mean_links_mean,
       min(arrival_rate) AS worst_arrival_rate
FROM metrics WHERE n_evac_arrived IS NOT NULL GROUP BY 1
