-- uses: novel_texts, volume_from_aspects, volume_from_text
-- Each source's reading of a listing, most trusted first; the first one that found something decides.
WITH readings AS (
    SELECT item_id, title,
           list_filter(
               [{'low': tier1_issue_range_start, 'high': tier1_issue_range_end, 'field': 'aspects'},
                {'low': tier3_title_range_start, 'high': tier3_title_range_end, 'field': 'title'},
                {'low': tier1b_issue_single_volume, 'high': NULL, 'field': 'aspects'},
                {'low': tier2_book_title_volume, 'high': NULL, 'field': 'aspects'},
                {'low': tier3_title_volume, 'high': NULL, 'field': 'title'},
                {'low': tier3_title_hash_volume, 'high': NULL, 'field': 'title'},
                {'low': tier4_desc_range_start, 'high': tier4_desc_range_end, 'field': 'description'},
                {'low': tier4_desc_volume, 'high': NULL, 'field': 'description'}],
               lambda r: r.low IS NOT NULL AND NOT (r.field = 'description' AND regexp_matches(title, '\d'))
           ) AS found
    FROM novel_texts JOIN volume_from_aspects USING (item_id) JOIN volume_from_text USING (item_id)
)
SELECT item_id,
       found[1].low AS volume_number,
       list_filter(found, lambda r: r.high IS NOT NULL)[1].high AS volume_number_end,
       CASE WHEN len(found) = 0 OR regexp_matches(title, '{volume}\s*\d+(?:\s*,\s*\d+)+') THEN 'low'
            WHEN len(list_filter(found, lambda r: r.field = 'aspects')) > 0 THEN 'high'
            ELSE 'medium'
       END AS volume_confidence
FROM readings
