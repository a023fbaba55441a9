-- uses: staged_listings
WITH texts AS (
    SELECT NOT regexp_matches(coalesce(title, ''), '[^\s\v\x85\pZ]') AS no_title,
           NOT regexp_matches(coalesce(description, ''), '[^\s\v\x85\pZ]') AS no_description
    FROM staged_listings
)
SELECT count(*) AS listings, count(*) FILTER (no_title) AS blank_title,
       count(*) FILTER (no_description) AS blank_description,
       count(*) FILTER (no_title AND no_description) AS without_text
FROM texts
