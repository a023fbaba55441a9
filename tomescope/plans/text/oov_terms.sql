-- uses: listing_terms, term_vocabulary
SELECT term, contains(term, ' ') AS is_bigram, count(*) AS doc_count,
       (row_number() OVER (ORDER BY term) - 1) % greatest(1, count(*) OVER () // 40) = 0 AS in_sample
FROM listing_terms ANTI JOIN term_vocabulary USING (field, term)
WHERE split = 'test' AND field = 'description'
GROUP BY term
