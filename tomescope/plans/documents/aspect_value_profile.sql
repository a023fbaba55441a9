-- uses: response_archive, aspects_map
SELECT aspect_name, aspect_value, count(*) AS listings,
       (row_number() OVER (PARTITION BY aspect_name ORDER BY count(*) DESC, aspect_value))::INT AS value_rank,
       (sum(count(*)) OVER (PARTITION BY aspect_name))::BIGINT AS present_in,
       (SELECT count(*) FROM response_archive) AS total_items,
       list(coalesce(title, '') ORDER BY item_id)[1:3] AS example_titles
FROM aspects_map JOIN response_archive USING (item_id)
WHERE aspect_name IN ('Unit of Sale', 'Style', 'Format', 'Genre', 'Intended Audience') AND aspect_value <> ''
GROUP BY aspect_name, aspect_value
QUALIFY value_rank <= 15
