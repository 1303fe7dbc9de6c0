-- Planned share per scenario and shelter against the policy's share.
WITH sums AS (
    SELECT state_id, policy_id, sum(assigned_vehicles) AS T FROM zone_allocations GROUP BY ALL
),
per AS (
    SELECT s.state_id, s.policy_id, s.T, sh.shelter_id,
           (SELECT sum(a.assigned_vehicles) FROM zone_allocations a
            WHERE a.state_id = s.state_id AND a.policy_id = s.policy_id AND a.shelter_id = sh.shelter_id) AS a_s
    FROM sums s CROSS JOIN (SELECT unnest(range(6)) AS shelter_id) sh
),
pol AS (
    SELECT policy_id, CAST(substr(shelter, 8) AS BIGINT) AS shelter_id, ratio AS policy_share
    FROM (UNPIVOT shelter_policies ON shelter0, shelter1, shelter2, shelter3, shelter4, shelter5
          INTO NAME shelter VALUE ratio)
)
SELECT p.state_id, p.policy_id, CAST(p.shelter_id AS BIGINT) AS shelter_id,
       CASE WHEN p.T <> 0 THEN coalesce(p.a_s, 0) / p.T END AS assigned_share,
       q.policy_share,
       CASE WHEN p.T <> 0 THEN coalesce(p.a_s, 0) / p.T END - q.policy_share AS gap
FROM per p LEFT JOIN pol q ON q.policy_id = p.policy_id AND q.shelter_id = p.shelter_id
