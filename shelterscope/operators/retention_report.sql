-- Per healthy counted run with rows: totals and what the arrived filter keeps.
-- include: sources/scenario_runs.sql
done AS (SELECT 1)
SELECT state_id, policy_id,
       sum(links) AS rows_total,
       coalesce(sum(CASE WHEN arrived THEN links END), 0) AS rows_kept,
       count(*) AS vehicles_total,
       count_if(arrived) AS vehicles_arrived,
       coalesce(sum(CASE WHEN arrived THEN links END), 0) / sum(links) AS kept_share
FROM vehicles GROUP BY ALL
