-- uses: response_archive, aspects_map
WITH candidates AS (
    SELECT 'with_features' AS kind, r.*, aspect_value AS features
    FROM response_archive r JOIN aspects_map USING (item_id)
    WHERE aspect_name = 'Features'
    UNION ALL
    SELECT 'without_aspects', *, NULL FROM response_archive ANTI JOIN aspects_map USING (item_id)
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY fetched_at, fetch_id))::INT AS example_rank,
       item_id, title, features
FROM candidates
QUALIFY example_rank <= 10
