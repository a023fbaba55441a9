-- uses: staged_listings, volume_resolved
SELECT item_id, price,
       greatest(span, 1) AS volume_count,
       price / if(is_boxset AND span IS NOT NULL, nullif(span, 0), 1) AS price_per_volume
FROM staged_listings
JOIN (SELECT item_id, volume_number_end - volume_number + 1 AS span FROM volume_resolved) USING (item_id)
