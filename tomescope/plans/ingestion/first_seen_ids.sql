WITH first_hits AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, item_id) AS hits
    FROM (SELECT DISTINCT * FROM search_hits WHERE item_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY search_id, hit_rank) = 1
)
SELECT run_id, item_id, search_id, hit_rank,
       row_number() OVER (PARTITION BY run_id ORDER BY search_id, hit_rank) AS queue_position, hits
FROM first_hits
