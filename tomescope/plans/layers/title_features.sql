-- uses: clean_listings, folded_texts
SELECT item_id,
       length(c.title)::INT AS title_length,
       len(regexp_split_to_array(c.title, '[[:space:]]+'))::INT AS title_word_count,
       regexp_matches(f.title, '{volume}\s*\d+(?:\s*-\s*{volume}?\s*\d+|(?:\s*,\s*\d+)+)|complete set|full set')
           AS is_boxset
FROM clean_listings c JOIN folded_texts f USING (item_id)
