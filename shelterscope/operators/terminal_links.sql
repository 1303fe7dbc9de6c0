-- Cleaned shelter edge ids with listing counts and shelters.
SELECT regexp_replace(trim(edge_id), '^(-?\d+)\.0+$', '\1') AS edge_id,
       count(*) AS n_listings,
       list_sort(list_distinct(list(shelter_id))) AS shelter_ids
FROM shelter_edges WHERE edge_id IS NOT NULL
GROUP BY 1
