-- Per input table and documented column: rows, NULL cells and invalid ids (all columns present).
SELECT 'trajectories' AS table_name, 'src_file' AS column_name, true AS present, count(*) AS n_rows,
       count_if(src_file IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM trajectories
UNION ALL
SELECT 'trajectories' AS table_name, 'vehID' AS column_name, true AS present, count(*) AS n_rows,
       count_if(vehID IS NULL) AS n_null, CAST(count_if(vehID < 0) AS BIGINT) AS n_invalid FROM trajectories
UNION ALL
SELECT 'trajectories' AS table_name, 'linkID' AS column_name, true AS present, count(*) AS n_rows,
       count_if(linkID IS NULL) AS n_null, CAST(count_if(linkID < 0) AS BIGINT) AS n_invalid FROM trajectories
UNION ALL
SELECT 'trajectories' AS table_name, 'seq' AS column_name, true AS present, count(*) AS n_rows,
       count_if(seq IS NULL) AS n_null, CAST(count_if(seq < 0) AS BIGINT) AS n_invalid FROM trajectories
UNION ALL
SELECT 'trajectories' AS table_name, 'enterTime' AS column_name, true AS present, count(*) AS n_rows,
       count_if(enterTime IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM trajectories
UNION ALL
SELECT 'trajectories' AS table_name, 'leaveTime' AS column_name, true AS present, count(*) AS n_rows,
       count_if(leaveTime IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM trajectories
UNION ALL
SELECT 'trajectory_files' AS table_name, 'src_file' AS column_name, true AS present, count(*) AS n_rows,
       count_if(src_file IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM trajectory_files
UNION ALL
SELECT 'trajectory_files' AS table_name, 'n_bytes' AS column_name, true AS present, count(*) AS n_rows,
       count_if(n_bytes IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM trajectory_files
UNION ALL
SELECT 'trajectory_files' AS table_name, 'written_at' AS column_name, true AS present, count(*) AS n_rows,
       count_if(written_at IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM trajectory_files
UNION ALL
SELECT 'demand_states' AS table_name, 'state_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(state_id IS NULL) AS n_null, CAST(count_if(state_id < 0) AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'family' AS column_name, true AS present, count(*) AS n_rows,
       count_if(family IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'variant' AS column_name, true AS present, count(*) AS n_rows,
       count_if(variant IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'N_total' AS column_name, true AS present, count(*) AS n_rows,
       count_if(N_total IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone0' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone0 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone1' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone1 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone2' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone2 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone3' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone3 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone4' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone4 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone5' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone5 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone6' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone6 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone7' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone7 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone8' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone8 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone9' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone9 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone10' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone10 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone11' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone11 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone12' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone12 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone13' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone13 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone14' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone14 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone15' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone15 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone16' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone16 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone17' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone17 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone18' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone18 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone19' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone19 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone20' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone20 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone21' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone21 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone22' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone22 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone23' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone23 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone24' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone24 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone25' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone25 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone26' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone26 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone27' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone27 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone28' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone28 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone29' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone29 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone30' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone30 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'demand_states' AS table_name, 'zone31' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone31 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM demand_states
UNION ALL
SELECT 'zone_allocations' AS table_name, 'state_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(state_id IS NULL) AS n_null, CAST(count_if(state_id < 0) AS BIGINT) AS n_invalid FROM zone_allocations
UNION ALL
SELECT 'zone_allocations' AS table_name, 'policy_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(policy_id IS NULL) AS n_null, CAST(count_if(policy_id < 0) AS BIGINT) AS n_invalid FROM zone_allocations
UNION ALL
SELECT 'zone_allocations' AS table_name, 'zone32_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone32_id IS NULL) AS n_null, CAST(count_if(zone32_id < 0) AS BIGINT) AS n_invalid FROM zone_allocations
UNION ALL
SELECT 'zone_allocations' AS table_name, 'shelter_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter_id IS NULL) AS n_null, CAST(count_if(shelter_id < 0) AS BIGINT) AS n_invalid FROM zone_allocations
UNION ALL
SELECT 'zone_allocations' AS table_name, 'assigned_vehicles' AS column_name, true AS present, count(*) AS n_rows,
       count_if(assigned_vehicles IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_allocations
UNION ALL
SELECT 'shelter_policies' AS table_name, 'policy_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(policy_id IS NULL) AS n_null, CAST(count_if(policy_id < 0) AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'family' AS column_name, true AS present, count(*) AS n_rows,
       count_if(family IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'note' AS column_name, true AS present, count(*) AS n_rows,
       count_if(note IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'shelter0' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter0 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'shelter1' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter1 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'shelter2' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter2 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'shelter3' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter3 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'shelter4' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter4 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'shelter5' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter5 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'sum' AS column_name, true AS present, count(*) AS n_rows,
       count_if(sum IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'min' AS column_name, true AS present, count(*) AS n_rows,
       count_if(min IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'shelter_policies' AS table_name, 'max' AS column_name, true AS present, count(*) AS n_rows,
       count_if(max IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_policies
UNION ALL
SELECT 'zone_distances' AS table_name, 'zone32_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(zone32_id IS NULL) AS n_null, CAST(count_if(zone32_id < 0) AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'zone_distances' AS table_name, 'shelter0' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter0 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'zone_distances' AS table_name, 'shelter1' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter1 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'zone_distances' AS table_name, 'shelter2' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter2 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'zone_distances' AS table_name, 'shelter3' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter3 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'zone_distances' AS table_name, 'shelter4' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter4 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'zone_distances' AS table_name, 'shelter5' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter5 IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM zone_distances
UNION ALL
SELECT 'shelter_edges' AS table_name, 'shelter_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter_id IS NULL) AS n_null, CAST(count_if(shelter_id < 0) AS BIGINT) AS n_invalid FROM shelter_edges
UNION ALL
SELECT 'shelter_edges' AS table_name, 'shelter_name' AS column_name, true AS present, count(*) AS n_rows,
       count_if(shelter_name IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_edges
UNION ALL
SELECT 'shelter_edges' AS table_name, 'capacity_vehicles' AS column_name, true AS present, count(*) AS n_rows,
       count_if(capacity_vehicles IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_invalid FROM shelter_edges
UNION ALL
SELECT 'shelter_edges' AS table_name, 'edge_id' AS column_name, true AS present, count(*) AS n_rows,
       count_if(edge_id IS NULL) AS n_null, CAST(count_if(edge_id IS NOT NULL AND NOT regexp_matches(regexp_replace(trim(edge_id), '^(-?\d+)\.0+$', '\1'), '^-?\d+$')) AS BIGINT) AS n_invalid FROM shelter_edges
