-- uses: missing_summary, describe_mart, category_counts, price_histogram, price_boxplot, expensive_listings
-- uses: price_stats_by_location, outlier_share, us_crosstab, us_flag_rates, price_by_feature_value
SELECT 'missing_summary' AS report, count(*) AS row_count FROM missing_summary
UNION ALL SELECT 'describe_mart', count(*) FROM describe_mart
UNION ALL SELECT 'category_counts', count(*) FROM category_counts
UNION ALL SELECT 'price_histogram', count(*) FROM price_histogram
UNION ALL SELECT 'price_boxplot', count(*) FROM price_boxplot
UNION ALL SELECT 'expensive_listings', count(*) FROM expensive_listings
UNION ALL SELECT 'price_stats_by_location', count(*) FROM price_stats_by_location
UNION ALL SELECT 'outlier_share', count(*) FROM outlier_share
UNION ALL SELECT 'us_crosstab', count(*) FROM us_crosstab
UNION ALL SELECT 'us_flag_rates', count(*) FROM us_flag_rates
UNION ALL SELECT 'price_by_feature_value', count(*) FROM price_by_feature_value
