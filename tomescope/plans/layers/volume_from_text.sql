-- uses: novel_texts
WITH captures AS (
    SELECT item_id,
           regexp_extract(title, '{volume_or_part}\s*{number}', 1) AS tier3_title_volume,
           regexp_extract(title, '#\s*(\d{1,2})(?:\.\d+)?\b{not_ordinal}', 1) AS tier3_title_hash_volume,
           unnest(regexp_extract(title, '{volume_or_part}\s*(\d+)\s*-\s*{volume_or_part}?\s*(\d+)',
                                 ['tier3_title_range_start', 'tier3_title_range_end'])),
           regexp_extract(description, '{volume}\s*{number}', 1) AS tier4_desc_volume,
           unnest(regexp_extract(description, '{volume}\s*(\d+)\s*-\s*{volume}?\s*(\d+)',
                                 ['tier4_desc_range_start', 'tier4_desc_range_end']))
    FROM novel_texts
)
SELECT item_id, TRY_CAST(COLUMNS('tier.*') AS DOUBLE) FROM captures
