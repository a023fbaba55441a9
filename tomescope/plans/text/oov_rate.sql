-- uses: listing_terms, term_vocabulary, oov_terms
WITH counts AS (
    SELECT (SELECT count(DISTINCT term) FROM listing_terms WHERE split = 'test' AND field = 'description')
               AS test_terms,
           count(*) FILTER (NOT is_bigram) AS oov_unigrams,
           count(*) FILTER (is_bigram) AS oov_bigrams,
           (SELECT count(*) FROM term_vocabulary WHERE field = 'description') AS vocabulary_size,
           (SELECT count(*) FROM term_vocabulary v WHERE field = 'description' AND contains(v.term, ' '))
               AS vocabulary_bigrams
    FROM oov_terms
)
SELECT *, (oov_unigrams + oov_bigrams) / greatest(test_terms, 1) AS oov_rate FROM counts
