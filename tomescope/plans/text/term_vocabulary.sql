-- uses: stratified_split, listing_terms
WITH kept AS (
    SELECT field, term, sum(occurrences)::BIGINT AS term_count, count(*) AS doc_count
    FROM listing_terms
    WHERE split = 'train'
    GROUP BY field, term
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY term_count DESC, term)
        <= if(field = 'title', 2000, 3000)
)
SELECT *, (row_number() OVER (PARTITION BY field ORDER BY term) - 1)::INT AS term_index,
       ln((SELECT 1 + count(*) FROM stratified_split WHERE split = 'train') / (1 + doc_count)) + 1 AS idf
FROM kept
