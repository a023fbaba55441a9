-- uses: parse_items, staged_listings, listing_mart
WITH sides AS (
    SELECT 'searched_fetched' AS pair, item_id, true AS on_left FROM search_hits
    UNION SELECT 'searched_fetched', item_id, false FROM parse_items
    UNION SELECT 'fetched_stored', item_id, true FROM parse_items
    UNION SELECT 'fetched_stored', item_id, false FROM raw_listings
    UNION SELECT 'staged_mart', item_id, true FROM staged_listings
    UNION SELECT 'staged_mart', item_id, false FROM listing_mart
), ids AS (
    SELECT pair, bool_or(on_left) AS in_left, bool_or(NOT on_left) AS in_right
    FROM sides
    WHERE item_id IS NOT NULL
    GROUP BY pair, item_id
)
SELECT pair,
       count(*) FILTER (in_left) AS left_ids,
       count(*) FILTER (in_right) AS right_ids,
       count(*) FILTER (NOT in_right) AS only_left,
       count(*) FILTER (NOT in_left) AS only_right,
       only_left = 0 AND only_right = 0 AS aligned
FROM (VALUES ('searched_fetched'), ('fetched_stored'), ('staged_mart')) pairs(pair) LEFT JOIN ids USING (pair)
GROUP BY pair
