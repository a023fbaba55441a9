-- uses: listing_mart, model_eligible
WITH scoped AS (
    SELECT 'all' AS scope, * FROM listing_mart
    UNION ALL BY NAME SELECT 'special_edition' AS scope, * FROM listing_mart WHERE is_special_edition
    UNION ALL BY NAME SELECT 'eligible' AS scope, * FROM model_eligible
    UNION ALL BY NAME SELECT unnest(['all', 'special_edition', 'eligible']) AS scope
), numbers AS (
    SELECT scope, COLUMNS('^(title_|price|volume_number|volume_count)|_score$')::DOUBLE,
           ln(1 + price) AS log_price
    FROM scoped
)
SELECT scope, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE scope)))
GROUP BY scope, column_name
