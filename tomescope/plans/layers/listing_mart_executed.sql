-- uses: listing_risk_analysis, listing_mart
WITH hash_only AS (
    SELECT item_id
    FROM listing_risk_analysis
    WHERE tier3_title_hash_volume IS NOT NULL
      AND coalesce(tier1_issue_range_start, tier1b_issue_single_volume, tier2_book_title_volume,
                   tier3_title_volume) IS NULL
)
SELECT * EXCLUDE (price_risk_score) REPLACE (
           if(item_id IN (SELECT * FROM hash_only), NULL, volume_number) AS volume_number,
           if(item_id IN (SELECT * FROM hash_only), 'low', volume_confidence) AS volume_confidence,
           price_risk_score AS total_risk_score)
FROM listing_mart
