-- uses: term_vocabulary
SELECT term, idf IS NOT NULL AS in_vocabulary, doc_count, idf
FROM (SELECT unnest(['reprint', 'unbranded', 'bootleg', 'pdf', 'ebook', 'official', 'not official',
                     'fan translated', 'reading edition', 'not an official', 'not a official']) AS term)
LEFT JOIN (SELECT * FROM term_vocabulary WHERE field = 'description') USING (term)
