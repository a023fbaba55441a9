-- uses: novel_texts, title_features
SELECT item_id,
       regexp_matches(title, 'exclusive|bonus|special|platinum|collector|booklet|limited|fanbook|signed|obi|'
                             || 'first print|first edition|royal|1st print|sign') AS is_special_edition,
       regexp_matches(description, '\d+\.\d+')
           AND (is_boxset OR regexp_matches(description, '{volume}\s*\d+\s*-\s*\d+'))
           AS boxset_side_story_edition_included,
       regexp_matches(title, '(?s)vol. \d+\.\d+')
           AND NOT regexp_matches(title, '(?:vol\.?,?|vols\.?,?|volume|volumes)\s*\d+\s*-\s*\d+')
           AS standalone_side_story_edition,
       CASE WHEN regexp_matches(aspect_unit_of_sale, 'lot|set|bundle|single|unit')
            THEN regexp_matches(aspect_unit_of_sale, 'lot|set|bundle')
       END AS aspect_suggests_lot
FROM novel_texts JOIN title_features USING (item_id)
