-- uses: eligible_categories
WITH prices AS (
    SELECT feature, category, price,
           quantile_cont(price, 0.25) OVER box AS q1, quantile_cont(price, 0.75) OVER box AS q3,
           price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM eligible_categories
    WHERE price IS NOT NULL AND feature IN ('condition', 'is_boxset', 'is_special_edition')
    WINDOW box AS (PARTITION BY feature, category)
)
SELECT feature, category, count(*) AS n, q1, median(price) AS median, q3,
       least(q1, min(price) FILTER (inside)) AS whisker_low,
       greatest(q3, max(price) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM prices
GROUP BY feature, category, q1, q3
