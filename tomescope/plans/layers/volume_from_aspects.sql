-- uses: novel_texts
WITH captures AS (
    SELECT item_id,
           unnest(regexp_extract(
               aspect_issue_number, '^\s*(?:vol\.?\s*)?{number}\s*(?:-|to)\s*{number}{not_ordinal}',
               ['tier1_issue_range_start', 'tier1_issue_range_end'])),
           regexp_extract(aspect_issue_number, '^\s*{number}\s*$', 1) AS tier1b_issue_single_volume,
           regexp_extract(aspect_book_title, 'vol\.?\s*{number}', 1) AS tier2_book_title_volume
    FROM novel_texts
)
SELECT item_id, TRY_CAST(COLUMNS('tier.*') AS DOUBLE) FROM captures
