SELECT item_id, searched_at AS first_seen_at, run_id, search_term
FROM search_hits ANTI JOIN raw_listings USING (item_id)
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY searched_at, search_id, hit_rank) = 1
