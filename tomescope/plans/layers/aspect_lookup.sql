-- uses: current_listings
WITH parsed AS (
    SELECT item_id, localized_aspects,
           CASE WHEN json_valid(localized_aspects) THEN
               CASE WHEN json_type(localized_aspects) = 'ARRAY'
                    THEN from_json(localized_aspects, '[{"name": "VARCHAR", "value": "VARCHAR"}]') END
           END AS aspects
    FROM current_listings
)
SELECT item_id,
       list_filter(aspects, lambda a: a.name = 'Book Title')[1].value AS aspect_book_title,
       list_filter(aspects, lambda a: a.name = 'Issue Number')[1].value AS aspect_issue_number,
       list_filter(aspects, lambda a: a.name = 'Unit of Sale')[1].value AS aspect_unit_of_sale,
       localized_aspects IS NOT NULL AND aspects IS NULL AS aspects_malformed
FROM parsed
