-- uses: price_feature_sets, train_listings
WITH predictions AS (
    SELECT item_id, title, is_boxset, is_special_edition, volume_count, price AS actual,
           coalesce(comparable, (SELECT median(price) FROM train_listings)) AS predicted
    FROM price_feature_sets
    LEFT JOIN (SELECT seller_location, volume_tier_encoded, median(price) AS comparable
               FROM train_listings GROUP BY ALL) USING (seller_location, volume_tier_encoded)
    WHERE split = 'test'
)
SELECT *, round(actual - predicted, 6) AS residual, abs(residual) AS abs_error,
       100 * abs_error / actual AS ape_pct
FROM predictions
WHERE predicted IS NOT NULL
