-- The top 10% of scenarios by links_mean (at least one).
-- include: operators/scenario_metrics_cte.sql
vals AS (SELECT state_id, policy_id, links_mean AS value FROM metrics WHERE links_mean IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY value DESC, state_id, policy_id) AS position, count(*) OVER () AS n
    FROM vals
)
SELECT position, state_id, policy_id, value FROM ranked
WHERE position <= greatest(1, floor(n * 0.1::DOUBLE))
