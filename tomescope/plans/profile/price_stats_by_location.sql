-- uses: model_eligible
SELECT seller_location, count(*) AS listings,
       100 * count(*) / (SELECT count(*) FROM model_eligible) AS share_pct,
       count(price) AS priced, avg(price) AS mean, median(price) AS median, stddev_samp(price) AS std,
       min(price) AS minimum, max(price) AS maximum
FROM model_eligible
WHERE seller_location IS NOT NULL
GROUP BY seller_location
