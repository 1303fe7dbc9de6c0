-- Per simulated scenario: mean assigned distance, links_mean and arrivals.
-- include: operators/scenario_metrics_cte.sql
d AS (
    SELECT zone32_id, CAST(substr(shelter, 8) AS BIGINT) AS shelter_id, distance
    FROM (UNPIVOT zone_distances ON shelter0, shelter1, shelter2, shelter3, shelter4, shelter5
          INTO NAME shelter VALUE distance)
),
dist AS (
    SELECT a.state_id, a.policy_id,
           CASE WHEN sum(a.assigned_vehicles) <> 0
                THEN sum(a.assigned_vehicles * d.distance) / sum(a.assigned_vehicles) END AS dist_to_assigned_shelter_mean
    FROM zone_allocations a LEFT JOIN d ON d.zone32_id = a.zone32_id AND d.shelter_id = a.shelter_id
    WHERE a.assigned_vehicles IS NOT NULL GROUP BY ALL
)
SELECT m.state_id, m.policy_id, dist.dist_to_assigned_shelter_mean, m.links_mean, m.n_evac_arrived
FROM metrics m LEFT JOIN dist USING (state_id, policy_id)
WHERE m.links_mean IS NOT NULL
