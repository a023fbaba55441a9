-- uses: price_feature_sets
WITH categories AS (
    UNPIVOT (SELECT item_id, split, currency, seller_location FROM price_feature_sets)
    ON currency, seller_location INTO NAME source VALUE category
), cells AS (
    SELECT item_id, split, feature, raw_value
    FROM (SELECT item_id, split, COLUMNS('^(title|volume|condition|is)_|_side_story_')::DOUBLE
          FROM price_feature_sets)
    UNPIVOT (raw_value FOR feature IN (COLUMNS(* EXCLUDE (item_id, split))))
    UNION ALL
    SELECT item_id, split, source || '=' || known, (category = known)::DOUBLE
    FROM categories
    JOIN (SELECT DISTINCT source, category AS known FROM categories WHERE split = 'train') USING (source)
), scales AS (
    SELECT feature,
           coalesce(nullif(quantile_cont(raw_value, 0.75) - quantile_cont(raw_value, 0.25), 0), 1) AS divisor
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
)
SELECT item_id, feature, split, raw_value, divisor, raw_value / divisor AS scaled_value
FROM cells JOIN scales USING (feature)
WHERE raw_value <> 0
