-- uses: latest_listing, parse_items
WITH winners AS (
    SELECT *,
           first_value(fetched_at) OVER (PARTITION BY item_id ORDER BY run_id, fetched_at) AS first_fetched_at
    FROM parse_items p
    WHERE EXISTS (SELECT 1 FROM search_hits h WHERE h.run_id = p.run_id AND h.item_id = p.requested_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT w.item_id, w.title, w.price, w.currency, w.condition, w.seller_location, w.description,
       w.localized_aspects,
       CASE WHEN s.item_id IS NULL THEN w.first_fetched_at ELSE s.created_at END AS created_at,
       w.run_id AS last_run_id
FROM winners w LEFT JOIN latest_listing s ON s.item_id = w.item_id
UNION ALL
SELECT *, NULL FROM latest_listing ANTI JOIN winners USING (item_id)
