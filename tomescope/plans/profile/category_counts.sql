-- uses: listing_mart, eligible_categories
WITH entries AS (
    SELECT 'all' AS scope, 'risk_category' AS column_name, risk_category AS category FROM listing_mart
    UNION ALL
    SELECT 'eligible', feature, category
    FROM eligible_categories
    WHERE feature IN ('risk_category', 'condition', 'seller_location')
)
SELECT *, count(*) AS listings, count(*) OVER (PARTITION BY scope, column_name) AS distinct_values
FROM entries
GROUP BY scope, column_name, category
