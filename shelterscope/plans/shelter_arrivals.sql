-- Per healthy counted scenario and shelter: vehicles that reached it against vehicles planned.
-- include: sources/scenario_runs.sql
pairs AS (
    SELECT DISTINCT regexp_replace(trim(edge_id), '^(-?\d+)\.0+$', '\1') AS edge_id, shelter_id
    FROM shelter_edges WHERE edge_id IS NOT NULL
),
reached AS (
    SELECT v.state_id, v.policy_id, p.shelter_id, count(*) AS n
    FROM vehicles v JOIN pairs p ON CAST(v.last_link AS VARCHAR) = p.edge_id
    WHERE v.arrived GROUP BY ALL
),
planned AS (
    SELECT state_id, policy_id, shelter_id, sum(assigned_vehicles) AS a
    FROM zone_allocations WHERE assigned_vehicles IS NOT NULL GROUP BY ALL
),
base AS (
    SELECT h.state_id, h.policy_id, CAST(s.shelter_id AS BIGINT) AS shelter_id
    FROM run_health h CROSS JOIN (SELECT unnest(range(6)) AS shelter_id) s
    WHERE h.n_bad_rows = 0
)
SELECT b.state_id, b.policy_id, b.shelter_id,
       coalesce(r.n, 0) AS arrived_vehicles,
       CAST(coalesce(p.a, 0) AS DOUBLE) AS assigned_vehicles,
       CASE WHEN coalesce(p.a, 0) <> 0 THEN coalesce(r.n, 0) / p.a END AS arrived_share_of_assigned
FROM base b
LEFT JOIN reached r USING (state_id, policy_id, shelter_id)
LEFT JOIN planned p USING (state_id, policy_id, shelter_id)
