-- uses: parse_items, fetches_as_listings as current_listings, listing_mart
SELECT p.fetch_id, p.item_id, p.fetched_at, m.title, m.price, text_risk_score, price_risk_score, total_risk_score
FROM listing_mart m JOIN parse_items p ON p.fetch_id::VARCHAR = m.item_id
WHERE risk_category = 'High Risk'
