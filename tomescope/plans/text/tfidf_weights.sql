-- uses: listing_terms, term_vocabulary
SELECT item_id, field, term, occurrences,
       occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY item_id, field)) AS weight
FROM listing_terms JOIN term_vocabulary USING (field, term)
