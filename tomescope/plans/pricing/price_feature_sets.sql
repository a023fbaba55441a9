-- uses: model_eligible
SELECT item_id, title, title_length, title_word_count, volume_count, volume_tier_encoded, condition_encoded,
       coalesce(currency, 'None') AS currency, coalesce(seller_location, 'None') AS seller_location,
       COLUMNS('^is_|_side_story_'), price,
       if(('0x' || md5('42' || item_id)[1:8])::BIGINT % 100 < 80, 'train', 'test') AS split,
       if(split = 'train', ('0x' || md5('42' || item_id)[9:16])::BIGINT % 5, NULL)::INT AS fold
FROM model_eligible
WHERE price IS NOT NULL
