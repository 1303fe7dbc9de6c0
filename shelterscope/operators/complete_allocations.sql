WITH zones AS (
  SELECT state_id, CAST(replace(zone, 'zone', '') AS BIGINT) AS zone32_id, vehicles
  FROM (UNPIVOT demand_states ON COLUMNS('^zone[0-9]+$') INTO NAME zone VALUE vehicles)
  WHERE vehicles > 0
), shares AS (
  SELECT policy_id, CAST(replace(shelter, 'shelter', '') AS BIGINT) AS shelter_id, share,
    sum(share) OVER (PARTITION BY policy_id) AS total
  FROM (UNPIVOT shelter_policies ON COLUMNS('^shelter[0-9]+$') INTO NAME shelter VALUE share)
  WHERE share > 0
)
SELECT state_id, policy_id, zone32_id, shelter_id, sum(coalesce(assigned_vehicles, 0)) AS assigned_vehicles, true AS planned
FROM zone_allocations
GROUP BY ALL
UNION ALL
SELECT state_id, policy_id, zone32_id, shelter_id, vehicles * share / total, false
FROM zones CROSS JOIN shares
WHERE (state_id, policy_id) NOT IN (SELECT (state_id, policy_id) FROM zone_allocations)
