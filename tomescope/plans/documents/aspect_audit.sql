-- uses: latest_documents, aspects_map
WITH counts AS (
    SELECT (SELECT count(*) FROM latest_documents) AS total_items,
           count(DISTINCT item_id) AS pct_with_aspects,
           count(*) FILTER (aspect_name = 'Features') AS pct_with_features,
           count(*) FILTER (aspect_name = 'Issue Number') AS pct_with_issue_number,
           count(*) FILTER (aspect_name = 'Series Title') AS pct_with_series_title
    FROM aspects_map
)
SELECT total_items, round_even(1000 * COLUMNS('pct_.*') / greatest(total_items, 1), 0) / 10 FROM counts
