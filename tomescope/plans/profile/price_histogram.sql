-- uses: model_eligible
WITH measured AS (
    SELECT unnest(['price', 'log_price']) AS measure, unnest([price, ln(1 + price)]) AS x
    FROM model_eligible
    WHERE price IS NOT NULL
), bins AS (
    SELECT measure, unnest(range(40))::INT AS bin,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measured
    GROUP BY measure
)
SELECT measure, bin, lo + bin * (hi - lo) / 40 AS bin_start, lo + (bin + 1) * (hi - lo) / 40 AS bin_end,
       count(*) FILTER (least(floor((x - lo) / (hi - lo) * 40), 39) = bin) AS listings
FROM bins JOIN measured USING (measure)
GROUP BY measure, bin, lo, hi
