-- uses: eligible_categories
SELECT feature, category, count(price) AS priced, avg(price) AS mean, median(price) AS median
FROM eligible_categories
WHERE feature NOT IN ('risk_category', 'currency')
GROUP BY feature, category
