-- uses: classified_responses
SELECT *
FROM (SELECT json_extract_string(document, '$.itemId') AS item_id, fetch_id, fetched_at, document
      FROM classified_responses
      WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
