-- uses: train_listings
-- Among equally frequent values, mode takes the first that it is given.
SELECT median(COLUMNS('^(title|volume|condition)_'))::DOUBLE,
       mode(currency ORDER BY currency) AS currency,
       mode(seller_location ORDER BY seller_location) AS seller_location,
       avg(COLUMNS('^is_|_side_story_')::INT) > 0.5
FROM train_listings
