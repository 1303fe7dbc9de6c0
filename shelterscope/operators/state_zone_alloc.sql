-- Per state: summed vehicles per zone, NULL when every value is NULL.
SELECT state_id,
       sum(zone0) AS state_zone0_alloc,
       sum(zone1) AS state_zone1_alloc,
       sum(zone2) AS state_zone2_alloc,
       sum(zone3) AS state_zone3_alloc,
       sum(zone4) AS state_zone4_alloc,
       sum(zone5) AS state_zone5_alloc,
       sum(zone6) AS state_zone6_alloc,
       sum(zone7) AS state_zone7_alloc,
       sum(zone8) AS state_zone8_alloc,
       sum(zone9) AS state_zone9_alloc,
       sum(zone10) AS state_zone10_alloc,
       sum(zone11) AS state_zone11_alloc,
       sum(zone12) AS state_zone12_alloc,
       sum(zone13) AS state_zone13_alloc,
       sum(zone14) AS state_zone14_alloc,
       sum(zone15) AS state_zone15_alloc,
       sum(zone16) AS state_zone16_alloc,
       sum(zone17) AS state_zone17_alloc,
       sum(zone18) AS state_zone18_alloc,
       sum(zone19) AS state_zone19_alloc,
       sum(zone20) AS state_zone20_alloc,
       sum(zone21) AS state_zone21_alloc,
       sum(zone22) AS state_zone22_alloc,
       sum(zone23) AS state_zone23_alloc,
       sum(zone24) AS state_zone24_alloc,
       sum(zone25) AS state_zone25_alloc,
       sum(zone26) AS state_zone26_alloc,
       sum(zone27) AS state_zone27_alloc,
       sum(zone28) AS state_zone28_alloc,
       sum(zone29) AS state_zone29_alloc,
       sum(zone30) AS state_zone30_alloc,
       sum(zone31) AS state_zone31_alloc
FROM demand_states GROUP BY state_id
