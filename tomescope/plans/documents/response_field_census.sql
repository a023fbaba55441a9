-- uses: latest_documents
SELECT field.key AS field_name,
       count(DISTINCT item_id) AS documents,
       count(DISTINCT item_id) FILTER (field.type <> 'NULL') AS non_null,
       count(DISTINCT item_id) / (SELECT count(*) FROM latest_documents) AS share
FROM latest_documents, LATERAL json_each(document) AS field
GROUP BY field.key
