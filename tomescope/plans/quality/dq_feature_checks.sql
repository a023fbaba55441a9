-- uses: model_eligible
WITH totals AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (price < 0) AS negative_price,
           11 * count(*) - count(title_length) - count(title_word_count) - count(volume_count)
               - count(volume_tier_encoded) - count(condition_encoded) - count(currency)
               - count(seller_location) - count(is_boxset) - count(is_special_edition)
               - count(boxset_side_story_edition_included) - count(standalone_side_story_edition)
               AS null_feature,
           count(*) FILTER (volume_count < 0) AS negative_volume_count,
           count(*) - count(price) AS null_price
    FROM model_eligible
)
SELECT check_name, failures, checked_rows, if(failures = 0, 'pass', 'fail') AS status
FROM totals UNPIVOT (failures FOR check_name IN (negative_price, null_feature, negative_volume_count, null_price))
