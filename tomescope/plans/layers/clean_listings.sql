-- uses: current_listings
SELECT item_id,
       trim(title, ' ') AS title,
       CASE WHEN isfinite(price) AND price > 0 THEN price END AS price,
       upper(trim(currency, ' ')) AS currency,
       CASE WHEN condition IS NOT NULL THEN coalesce(array_to_string(list_transform(
           regexp_extract_all(lower(trim(condition, ' ')), '[\pL\pN]+|[^\pL\pN]+'),
           lambda word: upper(word[1]) || word[2:]), ''), '')
       END AS condition,
       upper(trim(seller_location, ' ')) AS seller_location,
       trim(description, ' ') AS description,
       localized_aspects,
       created_at AS fetched_at
FROM current_listings
