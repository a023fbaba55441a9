-- uses: latest_documents
WITH entries AS (
    SELECT item_id, unnest(aspects) AS entry, generate_subscripts(aspects, 1) AS place
    FROM (SELECT item_id, json_extract(document, '$.localizedAspects[*]') AS aspects FROM latest_documents)
)
SELECT item_id,
       json_extract_string(entry, '$.name') AS aspect_name,
       json_extract_string(entry, '$.value') AS aspect_value
FROM entries
WHERE aspect_name <> ''
QUALIFY place = max(place) OVER (PARTITION BY item_id, aspect_name)
