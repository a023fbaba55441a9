-- uses: clean_listings, folded_texts
SELECT item_id, c.title,
       CASE WHEN c.title IS NULL THEN 'null_title' ELSE list_filter(
           ['manga', 'figure', 'tapestry', 'artbook', 'poster', 'blanket', 'acrylic', 't-shirt', 'cosplay',
            'keychain', 'sticker', 'wall scroll', 'phone case', 'figurine', 'diorama', 'nendoroid', 'figma',
            ' statue', ' scale', 'prize', 'bandai'],
           lambda phrase: contains(f.title, phrase))[1]
       END AS reason
FROM clean_listings c JOIN folded_texts f USING (item_id)
WHERE reason IS NOT NULL
