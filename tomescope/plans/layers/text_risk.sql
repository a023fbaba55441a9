-- uses: staged_listings, novel_texts
WITH findings AS (
    SELECT item_id,
           regexp_matches(title, 'reprint|unbranded|bootleg|pdf|ebook|custom print|reading edition')
               OR regexp_matches(description,
                   'reprint|not original|loose|print on demand|not an official|not official|not suitable|'
                   || 'fan translated|fan-translated|not from original|reading edition') AS worded,
           regexp_matches(title, '(not|no|never)\s+(\w+\s+){0,4}(reprint|unofficial|bootleg)')
               OR regexp_matches(description,
                   '(?s)(not|no|never|isn''t|isnt|without)\s+(\w+\s+){0,4}'
                   || '(reprint|unofficial|fan.?translated|bootleg)') AS denied
    FROM novel_texts
)
SELECT item_id,
       70 * (description IS NOT NULL AND NOT denied AND (worded OR condition IS NULL))::INT AS text_risk_score
FROM staged_listings JOIN findings USING (item_id)
