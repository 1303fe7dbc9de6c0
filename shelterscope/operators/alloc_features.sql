-- Per scenario: whole vehicles per shelter, their spread, and zone load statistics.
WITH rows AS (
    SELECT state_id, policy_id, zone32_id, shelter_id,
           CAST(trunc(coalesce(assigned_vehicles, 0)) AS BIGINT) AS v
    FROM zone_allocations
),
zones AS (
    SELECT state_id, policy_id, zone32_id, sum(v) AS zone_total FROM rows GROUP BY ALL
),
zstats AS (
    SELECT state_id, policy_id, avg(zone_total) AS alloc_zone_mean,
           coalesce(stddev_samp(zone_total), 0) AS alloc_zone_std,
           CAST(max(zone_total) AS DOUBLE) AS alloc_zone_max, CAST(min(zone_total) AS DOUBLE) AS alloc_zone_min
    FROM zones GROUP BY ALL
),
shel AS (
    SELECT state_id, policy_id,
           CAST(coalesce(sum(v) FILTER (WHERE shelter_id = 0), 0) AS BIGINT) AS s0,
           CAST(coalesce(sum(v) FILTER (WHERE shelter_id = 1), 0) AS BIGINT) AS s1,
           CAST(coalesce(sum(v) FILTER (WHERE shelter_id = 2), 0) AS BIGINT) AS s2,
           CAST(coalesce(sum(v) FILTER (WHERE shelter_id = 3), 0) AS BIGINT) AS s3,
           CAST(coalesce(sum(v) FILTER (WHERE shelter_id = 4), 0) AS BIGINT) AS s4,
           CAST(coalesce(sum(v) FILTER (WHERE shelter_id = 5), 0) AS BIGINT) AS s5
    FROM rows GROUP BY ALL
),
x AS (
    SELECT *, [s0, s1, s2, s3, s4, s5]::DOUBLE[] AS xs, s0 + s1 + s2 + s3 + s4 + s5 AS total FROM shel
)
SELECT x.state_id, x.policy_id, s0 AS alloc_shelter_0_veh, s1 AS alloc_shelter_1_veh, s2 AS alloc_shelter_2_veh,
       s3 AS alloc_shelter_3_veh, s4 AS alloc_shelter_4_veh, s5 AS alloc_shelter_5_veh,
       CASE WHEN total > 0 THEN 0.0 - coalesce(list_sum(list_transform(list_filter(xs, lambda v: v > 0),
                                                        lambda v: (v / total) * ln(v / total))), 0) ELSE 0 END AS alloc_shelter_entropy,
       CASE WHEN total > 0 THEN 2.0 * list_sum(list_transform(list_sort(xs), lambda v, i: i * v)) / (6 * total) - 7.0 / 6
            ELSE 0 END AS alloc_shelter_gini,
       CASE WHEN total > 0 THEN list_max(xs) / total ELSE 0 END AS alloc_shelter_max_share,
       total AS alloc_total_assigned,
       alloc_zone_mean, alloc_zone_std, alloc_zone_max, alloc_zone_min
FROM x JOIN zstats USING (state_id, policy_id)
