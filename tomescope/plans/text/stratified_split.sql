-- uses: staged_listings, text_risk
WITH ordered AS (
    SELECT item_id, coalesce(title, '') AS title, coalesce(description, '') AS description,
           (text_risk_score > 0)::INT AS label,
           row_number() OVER (PARTITION BY label ORDER BY md5('42' || item_id), item_id) AS place,
           count(*) OVER (PARTITION BY label) AS n,
           ceil(15 * n / 100) AS test_size
    FROM staged_listings JOIN text_risk USING (item_id)
    WHERE regexp_matches(concat(title, description), '[^\s\v\x85\pZ]')
)
SELECT item_id, title, description, label,
       CASE WHEN place <= test_size THEN 'test'
            WHEN place <= test_size + ceil(15 * (n - test_size) / 85) THEN 'val'
            ELSE 'train'
       END AS split
FROM ordered
