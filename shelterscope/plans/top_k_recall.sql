-- Per target and share: overlap of the actual and stand-in top-k sets.
-- include: plans/state_mean_pairs_cte.sql
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY actual DESC, state_id, policy_id) AS pa,
              row_number() OVER (PARTITION BY target ORDER BY predicted DESC, state_id, policy_id) AS pp,
              count(*) OVER (PARTITION BY target) AS n
    FROM pairs
),
r AS (SELECT unnest([0.05::DOUBLE, 0.1::DOUBLE, 0.2::DOUBLE, 0.5::DOUBLE]) AS ratio),
k AS (SELECT ranked.*, r.ratio, CAST(greatest(1, floor(n * r.ratio)) AS BIGINT) AS k FROM ranked CROSS JOIN r)
SELECT target, ratio, k, count_if(pa <= k AND pp <= k) AS overlap, count_if(pa <= k AND pp <= k) / k AS recall
FROM k GROUP BY target, ratio, k
