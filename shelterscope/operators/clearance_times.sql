-- Per healthy counted scenario and share of the fleet: when that many vehicles had arrived.
-- include: sources/scenario_runs.sql
placed AS (
    SELECT state_id, policy_id, arrive,
           row_number() OVER (PARTITION BY state_id, policy_id ORDER BY arrive) AS place
    FROM vehicles WHERE arrived
),
wanted AS (
    SELECT h.state_id, h.policy_id, p.pct, CAST((p.pct * s.N_total + 99) // 100 AS BIGINT) AS n_needed
    FROM run_health h JOIN demand_states s USING (state_id)
    CROSS JOIN (SELECT unnest([25, 50, 75, 90]) AS pct) p
    WHERE h.n_bad_rows = 0
)
SELECT w.state_id, w.policy_id, w.pct, w.n_needed, p.arrive AS clear_time
FROM wanted w LEFT JOIN placed p
  ON p.state_id = w.state_id AND p.policy_id = w.policy_id AND p.place = w.n_needed
