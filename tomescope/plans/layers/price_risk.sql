-- uses: staged_listings, novel_texts, volume_resolved, volume_pricing
SELECT item_id,
       greatest(
           if(is_boxset AND volume_number_end IS NOT NULL AND price_per_volume < 5, 30, 0),
           if(s.price < 10 AND s.condition IS NOT NULL AND NOT regexp_matches(t.condition, 'acceptable|used'),
              15, 0)) AS price_risk_score
FROM staged_listings s
JOIN novel_texts t USING (item_id)
JOIN volume_resolved USING (item_id)
JOIN volume_pricing USING (item_id)
