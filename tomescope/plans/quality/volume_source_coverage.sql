-- uses: listing_risk_analysis
WITH sources(place, source) AS (
    VALUES (1, 'tier1_issue_range_start'), (2, 'tier3_title_range_start'), (3, 'tier1b_issue_single_volume'),
           (4, 'tier2_book_title_volume'), (5, 'tier3_title_volume'), (6, 'tier3_title_hash_volume'),
           (7, 'tier4_desc_range_start'), (8, 'tier4_desc_volume')
), findings AS (
    SELECT item_id, source,
           volume_number IS NOT NULL AND place = min(place) OVER (PARTITION BY item_id) AS decides
    FROM (UNPIVOT listing_risk_analysis ON COLUMNS('^tier') INTO NAME source VALUE reading)
    JOIN sources USING (source)
), counts AS (
    SELECT source, count(item_id) AS found, count(*) FILTER (decides) AS decided
    FROM sources LEFT JOIN findings USING (source)
    GROUP BY source
    UNION ALL
    SELECT 'none', count(*) - (SELECT count(DISTINCT item_id) FROM findings), count(*) - count(volume_number)
    FROM listing_risk_analysis
)
SELECT *, found / (SELECT nullif(count(*), 0) FROM listing_risk_analysis) AS found_share FROM counts
