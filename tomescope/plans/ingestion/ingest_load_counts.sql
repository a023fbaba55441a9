-- uses: parse_items
WITH batch AS (
    SELECT fetch_id, item_id
    FROM parse_items p
    WHERE EXISTS (SELECT 1 FROM search_hits h WHERE h.run_id = p.run_id AND h.item_id = p.requested_id)
)
SELECT run_id,
       count(*) AS responses,
       count(item_id) AS loaded,
       count(*) - count(item_id) AS skipped,
       count(DISTINCT item_id) AS listings_written
FROM (SELECT DISTINCT run_id, fetch_id FROM item_responses) LEFT JOIN batch USING (fetch_id)
GROUP BY run_id
