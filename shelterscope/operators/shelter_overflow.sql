-- Per healthy counted scenario and shelter: arrivals against capacity, and when it was full.
-- include: sources/scenario_runs.sql
pairs AS (
    SELECT DISTINCT regexp_replace(trim(edge_id), '^(-?\d+)\.0+$', '\1') AS edge_id, shelter_id
    FROM shelter_edges WHERE edge_id IS NOT NULL
),
placed AS (
    SELECT v.state_id, v.policy_id, p.shelter_id, v.arrive,
           row_number() OVER (PARTITION BY v.state_id, v.policy_id, p.shelter_id ORDER BY v.arrive) AS place
    FROM vehicles v JOIN pairs p ON CAST(v.last_link AS VARCHAR) = p.edge_id
    WHERE v.arrived
),
base AS (
    SELECT h.state_id, h.policy_id, CAST(s.shelter_id AS BIGINT) AS shelter_id, c.capacity
    FROM run_health h CROSS JOIN (SELECT unnest(range(6)) AS shelter_id) s
    LEFT JOIN (SELECT shelter_id, max(capacity_vehicles) AS capacity FROM shelter_edges GROUP BY ALL) c
      ON c.shelter_id = s.shelter_id
    WHERE h.n_bad_rows = 0
)
SELECT b.state_id, b.policy_id, b.shelter_id, count(p.place) AS arrived_vehicles, b.capacity,
       CASE WHEN b.capacity IS NOT NULL THEN greatest(count(p.place) - b.capacity, 0) END AS overflow,
       max(CASE WHEN p.place = b.capacity THEN p.arrive END) AS full_at
FROM base b LEFT JOIN placed p
  ON p.state_id = b.state_id AND p.policy_id = b.policy_id AND p.shelter_id = b.shelter_id
GROUP BY b.state_id, b.policy_id, b.shelter_id, b.capacity
