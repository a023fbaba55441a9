-- uses: classified_responses, strip_html
SELECT fetch_id, run_id, fetched_at, item_id AS requested_id,
       json_extract_string(document, '$.itemId') AS item_id,
       json_extract_string(document, '$.title') AS title,
       TRY_CAST(regexp_extract(json_extract_string(document, '$.price.value'), '^-?[0-9]+(\.[0-9]+)?$')
                AS DOUBLE) AS price,
       json_extract_string(document, '$.price.currency') AS currency,
       json_extract_string(document, '$.condition') AS condition,
       json_extract_string(document, '$.itemLocation.country') AS seller_location,
       description,
       coalesce(json_extract_string(document, '$.localizedAspects'), '[]') AS localized_aspects,
       json_array_length(localized_aspects)::INT AS aspect_count
FROM classified_responses JOIN strip_html USING (fetch_id)
