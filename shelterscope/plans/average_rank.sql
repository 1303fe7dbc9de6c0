-- Per target and scenario: ascending ranks of actual and stand-in prediction, ties averaged.
-- include: plans/state_mean_pairs_cte.sql
done AS (SELECT 1)
SELECT target, state_id, policy_id,
       rank() OVER (PARTITION BY target ORDER BY actual)
         + (count(*) OVER (PARTITION BY target, actual) - 1) / 2.0 AS rank_actual,
       rank() OVER (PARTITION BY target ORDER BY predicted)
         + (count(*) OVER (PARTITION BY target, predicted) - 1) / 2.0 AS rank_pred
FROM pairs
