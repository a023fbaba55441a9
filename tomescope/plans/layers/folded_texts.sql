-- uses: clean_listings, aspect_lookup
-- Texts ready for matching: never null, ASCII lower case, and with a tab for the vertical tab that RE2's
-- white space class lacks.
SELECT item_id,
       translate(coalesce(COLUMNS('^(title|description|condition|aspect_.*)$'), ''),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || chr(11), 'abcdefghijklmnopqrstuvwxyz' || chr(9))
FROM clean_listings JOIN aspect_lookup USING (item_id)
