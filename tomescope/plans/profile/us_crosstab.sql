-- uses: eligible_categories
WITH counts AS (
    SELECT feature, is_us, category, count(*) AS n
    FROM eligible_categories
    WHERE feature IN ('currency', 'condition')
    GROUP BY ALL
)
SELECT feature, is_us, category, coalesce(n, 0) AS listings, coalesce(n, 0) / total AS row_share
FROM (SELECT feature, is_us, sum(n) AS total FROM counts GROUP BY ALL)
JOIN (SELECT DISTINCT feature, category FROM counts) USING (feature)
LEFT JOIN counts USING (feature, is_us, category)
