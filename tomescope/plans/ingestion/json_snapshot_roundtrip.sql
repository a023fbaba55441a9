-- uses: parse_items
SELECT * EXCLUDE (fetched_at, requested_id) FROM parse_items
