-- uses: parse_items
SELECT * REPLACE (fetch_id::VARCHAR AS item_id), fetched_at AS created_at FROM parse_items
