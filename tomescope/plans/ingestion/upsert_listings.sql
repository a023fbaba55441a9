-- uses: latest_listing, parse_items
WITH winners AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY item_id) AS first_fetched_at
    FROM parse_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT w.item_id, w.title, w.price, w.currency, w.condition, w.seller_location, w.description,
       w.localized_aspects,
       CASE WHEN s.item_id IS NULL THEN w.first_fetched_at ELSE s.created_at END AS created_at,
       CASE WHEN s.item_id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM winners w LEFT JOIN latest_listing s ON s.item_id = w.item_id
UNION ALL
SELECT *, 'keep' FROM latest_listing ANTI JOIN winners USING (item_id)
