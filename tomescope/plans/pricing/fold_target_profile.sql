-- uses: train_listings
SELECT fold, count(*) AS listings, avg(price) AS mean_price, max(price) AS max_price,
       count(*) FILTER (price > 200) AS over_200
FROM train_listings
GROUP BY fold
