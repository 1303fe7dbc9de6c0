-- include: sources/scenario_runs.sql
outcomes AS (
    SELECT state_id, policy_id, count(*) AS n_arrived,
           avg(arrive - depart) AS tt_mean,
           quantile_cont(arrive - depart, 0.5) AS tt_median,
           quantile_cont(arrive - depart, 0.9) AS tt_p90,
           max(arrive - depart) AS tt_max, min(arrive - depart) AS tt_min,
           avg(depart) AS depart_mean, avg(arrive) AS arrive_mean,
           quantile_cont(arrive, 0.9) AS arrive_p90,
           avg(links) AS links_mean, quantile_cont(links, 0.9) AS links_p90,
           avg(max_seq) AS maxseq_mean, quantile_cont(max_seq, 0.9) AS maxseq_p90
    FROM vehicles WHERE arrived GROUP BY ALL
),
grid AS (
    SELECT s.state_id, s.N_total, p.policy_id
    FROM demand_states s CROSS JOIN (SELECT DISTINCT policy_id FROM shelter_policies) p
),
metrics AS (
    SELECT g.state_id, g.policy_id,
           CASE WHEN h.src_file IS NOT NULL THEN g.N_total END AS n_evac_vehicles,
           CASE WHEN h.n_bad_rows = 0 THEN coalesce(o.n_arrived, 0) END AS n_evac_arrived,
           CASE WHEN h.n_bad_rows = 0 THEN CAST(coalesce(o.n_arrived, 0) AS DOUBLE) / NULLIF(g.N_total, 0) END AS arrival_rate,
           CASE WHEN h.n_bad_rows = 0 THEN o.tt_mean END AS tt_mean,
           CASE WHEN h.n_bad_rows = 0 THEN o.tt_median END AS tt_median,
           CASE WHEN h.n_bad_rows = 0 THEN o.tt_p90 END AS tt_p90,
           CASE WHEN h.n_bad_rows = 0 THEN CAST(o.tt_max AS DOUBLE) END AS tt_max,
           CASE WHEN h.n_bad_rows = 0 THEN CAST(o.tt_min AS DOUBLE) END AS tt_min,
           CASE WHEN h.n_bad_rows = 0 THEN o.depart_mean END AS depart_mean,
           CASE WHEN h.n_bad_rows = 0 THEN o.arrive_mean END AS arrive_mean,
           CASE WHEN h.n_bad_rows = 0 THEN o.arrive_p90 END AS arrive_p90,
           CASE WHEN h.n_bad_rows = 0 THEN o.links_mean END AS links_mean,
           CASE WHEN h.n_bad_rows = 0 THEN o.links_p90 END AS links_p90,
           CASE WHEN h.n_bad_rows = 0 THEN o.maxseq_mean END AS maxseq_mean,
           CASE WHEN h.n_bad_rows = 0 THEN o.maxseq_p90 END AS maxseq_p90,
           h.src_file,
           h.n_bad_rows > 0 AS failed,
           h.n_bad_rows
    FROM grid g
    LEFT JOIN run_health h USING (state_id, policy_id)
    LEFT JOIN outcomes o USING (state_id, policy_id)
),
