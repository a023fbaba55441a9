-- uses: upsert_listings as current_listings, listing_mart
SELECT m.*, action <> 'keep' AS refreshed FROM listing_mart m JOIN current_listings USING (item_id)
