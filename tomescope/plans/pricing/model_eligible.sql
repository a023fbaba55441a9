-- uses: listing_mart
SELECT *,
       coalesce(list_position(['Acceptable', 'Used', 'Good', 'Very Good', 'Like New', 'New', 'Brand New'],
                              condition), 3)::INT AS condition_encoded,
       list_position([volume_count = 1, volume_count BETWEEN 2 AND 5, volume_count BETWEEN 6 AND 15, true],
                     true)::INT AS volume_tier_encoded,
       ['single_volume', 'small_bundle', 'medium_set', 'complete_large_set'][volume_tier_encoded] AS volume_tier
FROM listing_mart
WHERE risk_category <> 'High Risk' AND volume_confidence <> 'low'
