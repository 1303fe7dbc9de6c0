-- Per arrived vehicle: departure, arrival, travel time, rows and greatest seq.
-- include: sources/scenario_runs.sql
done AS (SELECT 1)
SELECT state_id, policy_id, vehID, depart, arrive, arrive - depart AS travel_time, links, max_seq
FROM vehicles WHERE arrived
