-- Per state: the policy with the smallest links_mean, ties to the smaller policy_id.
-- include: operators/scenario_metrics_cte.sql
done AS (SELECT 1)
SELECT state_id, policy_id, links_mean, arrival_rate, n_policies
FROM (SELECT *, row_number() OVER (PARTITION BY state_id ORDER BY links_mean, policy_id) AS rn,
             count(*) OVER (PARTITION BY state_id) AS n_policies
      FROM metrics WHERE links_mean IS NOT NULL)
WHERE rn = 1
