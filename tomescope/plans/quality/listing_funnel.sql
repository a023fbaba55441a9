-- uses: latest_listing, listing_mart, model_eligible, price_feature_sets
WITH stages AS (
    SELECT 1 AS step, 'raw' AS stage, count(*) AS row_count FROM raw_listings
    UNION ALL SELECT 2, 'with_id', count(item_id) FROM raw_listings
    UNION ALL SELECT 3, 'latest', count(*) FROM latest_listing
    UNION ALL SELECT 4, 'mart', count(*) FROM listing_mart
    UNION ALL SELECT 5, 'low_risk', count(*) FROM listing_mart WHERE risk_category = 'Low Risk'
    UNION ALL SELECT 6, 'eligible', count(*) FROM model_eligible
    UNION ALL SELECT 7, 'priced', count(*) FROM price_feature_sets
    UNION ALL SELECT 8, 'train', count(*) FROM price_feature_sets WHERE split = 'train'
)
SELECT *,
       coalesce(lag(row_count) OVER (ORDER BY step) - row_count, 0) AS dropped,
       row_count / nullif(first_value(row_count) OVER (ORDER BY step), 0) AS share_of_raw
FROM stages
