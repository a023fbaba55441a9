-- uses: clean_listings, aspect_lookup, title_features, excluded_products
SELECT c.*, is_boxset, aspect_book_title, aspect_issue_number, aspect_unit_of_sale, title_length,
       title_word_count
FROM clean_listings c
JOIN aspect_lookup USING (item_id)
JOIN title_features USING (item_id)
ANTI JOIN excluded_products USING (item_id)
