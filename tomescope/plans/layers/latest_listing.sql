SELECT *
FROM raw_listings
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY created_at DESC NULLS FIRST, price DESC NULLS LAST, title NULLS FIRST, description NULLS FIRST,
             condition NULLS FIRST, currency NULLS FIRST, seller_location NULLS FIRST,
             localized_aspects NULLS FIRST) = 1
