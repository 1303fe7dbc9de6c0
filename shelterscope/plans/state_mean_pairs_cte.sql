-- include: operators/scenario_metrics_cte.sql
long AS (
    SELECT 'links_mean' AS target, state_id, policy_id, CAST(links_mean AS DOUBLE) AS actual FROM metrics WHERE links_mean IS NOT NULL
    UNION ALL
    SELECT 'links_p90', state_id, policy_id, CAST(links_p90 AS DOUBLE) FROM metrics WHERE links_p90 IS NOT NULL
    UNION ALL
    SELECT 'n_evac_arrived', state_id, policy_id, CAST(n_evac_arrived AS DOUBLE) FROM metrics WHERE n_evac_arrived IS NOT NULL
    UNION ALL
    SELECT 'arrival_rate', state_id, policy_id, CAST(arrival_rate AS DOUBLE) FROM metrics WHERE arrival_rate IS NOT NULL
),
pairs AS (
    SELECT target, state_id, policy_id, actual,
           avg(actual) OVER (PARTITION BY target, state_id) AS predicted
    FROM long
),
