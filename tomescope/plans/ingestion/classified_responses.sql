SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_extract_string(document, '$.itemId') IS NULL THEN 'no_item_id'
       END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM item_responses)
