-- uses: staged_listings, edition_flags, volume_resolved, review_queue, volume_pricing, text_risk, price_risk
SELECT *,
       item_id IN (SELECT item_id FROM review_queue) AS title_desc_mismatch,
       text_risk_score + price_risk_score AS total_risk_score,
       if(total_risk_score >= 50, 'High Risk', 'Low Risk') AS risk_category
FROM staged_listings
JOIN volume_from_aspects USING (item_id)
JOIN volume_from_text USING (item_id)
JOIN edition_flags USING (item_id)
JOIN volume_resolved USING (item_id)
JOIN (SELECT * EXCLUDE (price) FROM volume_pricing) USING (item_id)
JOIN text_risk USING (item_id)
JOIN price_risk USING (item_id)
