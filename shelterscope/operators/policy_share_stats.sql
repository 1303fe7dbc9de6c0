-- Per policy: mean share per shelter, entropy and largest share of the six shares.
WITH long AS (
    SELECT policy_id, CAST(substr(shelter, 8) AS BIGINT) AS shelter_id, ratio
    FROM (UNPIVOT shelter_policies ON shelter0, shelter1, shelter2, shelter3, shelter4, shelter5
          INTO NAME shelter VALUE ratio)
),
wide AS (
    SELECT policy_id,
           avg(ratio) FILTER (WHERE shelter_id = 0) AS r0, avg(ratio) FILTER (WHERE shelter_id = 1) AS r1,
           avg(ratio) FILTER (WHERE shelter_id = 2) AS r2, avg(ratio) FILTER (WHERE shelter_id = 3) AS r3,
           avg(ratio) FILTER (WHERE shelter_id = 4) AS r4, avg(ratio) FILTER (WHERE shelter_id = 5) AS r5
    FROM long GROUP BY 1
),
x AS (
    SELECT *, [coalesce(r0, 0), coalesce(r1, 0), coalesce(r2, 0), coalesce(r3, 0), coalesce(r4, 0), coalesce(r5, 0)] AS xs
    FROM wide
),
t AS (SELECT *, list_sum(xs) AS total FROM x)
SELECT policy_id, r0 AS policy_shelter_ratio_0, r1 AS policy_shelter_ratio_1, r2 AS policy_shelter_ratio_2,
       r3 AS policy_shelter_ratio_3, r4 AS policy_shelter_ratio_4, r5 AS policy_shelter_ratio_5,
       CASE WHEN total > 0 THEN 0.0 - coalesce(list_sum(list_transform(list_filter(xs, lambda v: v / total > 0),
                                                        lambda v: (v / total) * ln(v / total))), 0) ELSE 0 END AS policy_ratio_entropy,
       CASE WHEN total > 0 THEN list_max(xs) / total ELSE 0 END AS policy_ratio_max_share
FROM t
