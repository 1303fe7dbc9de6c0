-- Per target: Spearman's rho of actual against the stand-in prediction (p-value not included).
-- include: plans/state_mean_pairs_cte.sql
ranked AS (
    SELECT target,
           rank() OVER (PARTITION BY target ORDER BY actual)
             + (count(*) OVER (PARTITION BY target, actual) - 1) / 2.0 AS ra,
           rank() OVER (PARTITION BY target ORDER BY predicted)
             + (count(*) OVER (PARTITION BY target, predicted) - 1) / 2.0 AS rp
    FROM pairs
)
SELECT target, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rp) > 0
            THEN covar_pop(ra, rp) / (stddev_pop(ra) * stddev_pop(rp)) END AS rho
FROM ranked GROUP BY target
