-- uses: listing_risk_analysis
SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'tier|aspect|description|fetched_at|mismatch'))
FROM listing_risk_analysis
