-- uses: upsert_listings
SELECT * EXCLUDE (action) FROM upsert_listings
