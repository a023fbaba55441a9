-- uses: folded_texts, excluded_products
SELECT * FROM folded_texts ANTI JOIN excluded_products USING (item_id)
