-- Allocated zones without a full row of six shelter distances.
WITH counts AS (SELECT zone32_id, count(*) AS n_alloc_rows FROM zone_allocations GROUP BY 1),
d AS (
    SELECT zone32_id,
           (shelter0 IS NULL)::INT + (shelter1 IS NULL)::INT + (shelter2 IS NULL)::INT
         + (shelter3 IS NULL)::INT + (shelter4 IS NULL)::INT + (shelter5 IS NULL)::INT AS n_null
    FROM zone_distances
)
SELECT c.zone32_id, c.n_alloc_rows, d.zone32_id IS NULL AS missing_row,
       CAST(CASE WHEN d.zone32_id IS NULL THEN 6 ELSE d.n_null END AS BIGINT) AS n_null_distances
FROM counts c LEFT JOIN d USING (zone32_id)
WHERE d.zone32_id IS NULL OR d.n_null > 0
