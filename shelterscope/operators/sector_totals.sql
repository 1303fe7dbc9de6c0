-- Per state: vehicles in each compass sector (zones i, i+8, i+16, i+24).
SELECT state_id,
  coalesce(zone0,0)+coalesce(zone8,0)+coalesce(zone16,0)+coalesce(zone24,0) AS sector_N_total,
  coalesce(zone1,0)+coalesce(zone9,0)+coalesce(zone17,0)+coalesce(zone25,0) AS sector_NE_total,
  coalesce(zone2,0)+coalesce(zone10,0)+coalesce(zone18,0)+coalesce(zone26,0) AS sector_E_total,
  coalesce(zone3,0)+coalesce(zone11,0)+coalesce(zone19,0)+coalesce(zone27,0) AS sector_SE_total,
  coalesce(zone4,0)+coalesce(zone12,0)+coalesce(zone20,0)+coalesce(zone28,0) AS sector_S_total,
  coalesce(zone5,0)+coalesce(zone13,0)+coalesce(zone21,0)+coalesce(zone29,0) AS sector_SW_total,
  coalesce(zone6,0)+coalesce(zone14,0)+coalesce(zone22,0)+coalesce(zone30,0) AS sector_W_total,
  coalesce(zone7,0)+coalesce(zone15,0)+coalesce(zone23,0)+coalesce(zone31,0) AS sector_NW_total
FROM demand_states
