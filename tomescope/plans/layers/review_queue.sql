-- uses: staged_listings, volume_from_text
SELECT item_id, title, tier3_title_volume, tier3_title_range_start, tier3_title_range_end,
       tier4_desc_volume, tier4_desc_range_start, tier4_desc_range_end
FROM staged_listings JOIN volume_from_text USING (item_id)
WHERE tier3_title_volume <> tier4_desc_volume
   OR tier3_title_range_start <> tier4_desc_range_start
   OR tier3_title_range_end <> tier4_desc_range_end
