-- uses: prediction_diagnostics, model_eligible
WITH errors AS (
    SELECT volume_tier, actual, predicted, abs(actual - predicted) AS e,
           avg(actual) OVER (PARTITION BY volume_tier) AS mean
    FROM prediction_diagnostics JOIN model_eligible USING (item_id)
)
SELECT volume_tier, count(*) AS test_rows,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(e * e) / sum((actual - mean) ** 2)
            WHEN count(*) > 1 THEN bool_and(e = 0)::DOUBLE
       END AS r2,
       avg(e) AS mae, avg(e / actual) AS mape, 200 * avg(e / (abs(actual) + abs(predicted))) AS smape,
       sqrt(avg(e * e)) AS rmse
FROM errors
GROUP BY volume_tier
