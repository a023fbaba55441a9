WITH terms AS (
    SELECT keyword_id,
           unnest([keyword, keyword || ' special edition', keyword || ' limited edition']) AS search_term
    FROM search_keywords
)
SELECT keyword_id, search_term,
       count(item_id) AS hits, count(DISTINCT item_id) AS listings, count(DISTINCT run_id) AS runs
FROM terms
LEFT JOIN (SELECT DISTINCT * FROM search_hits WHERE item_id IS NOT NULL) USING (keyword_id, search_term)
GROUP BY keyword_id, search_term
