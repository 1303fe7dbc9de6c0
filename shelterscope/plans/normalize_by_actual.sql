-- Per target and scenario: actual and stand-in prediction scaled by the actual range.
-- include: plans/state_mean_pairs_cte.sql
r AS (SELECT *, min(actual) OVER (PARTITION BY target) AS lo, max(actual) OVER (PARTITION BY target) AS hi FROM pairs)
SELECT target, state_id, policy_id,
       CASE WHEN hi <> lo THEN (actual - lo) / (hi - lo) END AS actual_norm,
       CASE WHEN hi <> lo THEN (predicted - lo) / (hi - lo) END AS pred_norm
FROM r
