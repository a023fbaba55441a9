-- uses: latest_documents
SELECT item_id, regexp_replace(item_id, '[|/]', '_', 'g') AS safe_name, fetch_id, fetched_at,
       json_extract_string(document, '$.title') AS title,
       json_extract_string(document, '$.categoryPath') AS category_path
FROM latest_documents
