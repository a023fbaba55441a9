-- uses: listing_mart, model_eligible
SELECT keyword_id, keyword, count(h.item_id) AS found, count(m.item_id) AS in_mart,
       count(*) FILTER (m.risk_category = 'High Risk') AS high_risk,
       high_risk / nullif(in_mart, 0) AS high_risk_share,
       median(e.price_per_volume) FILTER (e.price_per_volume > 0) AS median_price_per_volume
FROM search_keywords
LEFT JOIN (SELECT DISTINCT keyword_id, item_id FROM search_hits) h USING (keyword_id)
LEFT JOIN listing_mart m ON m.item_id = h.item_id
LEFT JOIN model_eligible e ON e.item_id = h.item_id
GROUP BY keyword_id, keyword
