-- uses: model_eligible
SELECT seller_location, threshold,
       count(*) FILTER (price >= threshold) AS outliers,
       100 * outliers / nullif(sum(outliers) OVER (), 0) AS outlier_pct,
       100 * count(*) / sum(count(*)) OVER () AS baseline_pct
FROM (SELECT *, (SELECT quantile_cont(price, 0.95) FROM model_eligible) AS threshold FROM model_eligible)
GROUP BY seller_location, threshold
QUALIFY seller_location IS NOT NULL
