-- uses: latest_listing
-- What the layers are built from. Definitions about fetched listings put other rows in its place.
SELECT * FROM latest_listing
