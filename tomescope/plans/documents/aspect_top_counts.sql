-- uses: response_archive, aspects_map
WITH entries AS (
    SELECT 'aspect_name' AS kind, aspect_name AS entry FROM aspects_map
    UNION ALL
    SELECT 'category_path', category_path FROM response_archive WHERE category_path <> ''
)
SELECT kind, entry, count(*) AS listings,
       (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, entry))::INT AS entry_rank
FROM entries
GROUP BY kind, entry
QUALIFY entry_rank <= CASE kind WHEN 'aspect_name' THEN 20 ELSE 10 END
