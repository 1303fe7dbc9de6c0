-- Per scenario: vehicles assigned and their mean distance to the assigned shelter.
WITH d AS (
    SELECT zone32_id, CAST(substr(shelter, 8) AS BIGINT) AS shelter_id, distance
    FROM (UNPIVOT zone_distances ON shelter0, shelter1, shelter2, shelter3, shelter4, shelter5
          INTO NAME shelter VALUE distance)
),
r AS (
    SELECT a.state_id, a.policy_id, a.shelter_id, a.assigned_vehicles AS w, d.distance
    FROM zone_allocations a LEFT JOIN d ON d.zone32_id = a.zone32_id AND d.shelter_id = a.shelter_id
    WHERE a.assigned_vehicles IS NOT NULL
)
SELECT state_id, policy_id, sum(w) AS total_assigned,
       CASE WHEN sum(w) <> 0 THEN sum(w * distance) / sum(w) END AS dist_to_assigned_shelter_mean,
       CASE WHEN sum(w) FILTER (WHERE shelter_id = 0) <> 0 THEN sum(w * distance) FILTER (WHERE shelter_id = 0) / sum(w) FILTER (WHERE shelter_id = 0) END AS dist_to_shelter0_mean,
       CASE WHEN sum(w) FILTER (WHERE shelter_id = 1) <> 0 THEN sum(w * distance) FILTER (WHERE shelter_id = 1) / sum(w) FILTER (WHERE shelter_id = 1) END AS dist_to_shelter1_mean,
       CASE WHEN sum(w) FILTER (WHERE shelter_id = 2) <> 0 THEN sum(w * distance) FILTER (WHERE shelter_id = 2) / sum(w) FILTER (WHERE shelter_id = 2) END AS dist_to_shelter2_mean,
       CASE WHEN sum(w) FILTER (WHERE shelter_id = 3) <> 0 THEN sum(w * distance) FILTER (WHERE shelter_id = 3) / sum(w) FILTER (WHERE shelter_id = 3) END AS dist_to_shelter3_mean,
       CASE WHEN sum(w) FILTER (WHERE shelter_id = 4) <> 0 THEN sum(w * distance) FILTER (WHERE shelter_id = 4) / sum(w) FILTER (WHERE shelter_id = 4) END AS dist_to_shelter4_mean,
       CASE WHEN sum(w) FILTER (WHERE shelter_id = 5) <> 0 THEN sum(w * distance) FILTER (WHERE shelter_id = 5) / sum(w) FILTER (WHERE shelter_id = 5) END AS dist_to_shelter5_mean
FROM r GROUP BY ALL
