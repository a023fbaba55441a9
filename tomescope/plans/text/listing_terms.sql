-- uses: stratified_split
WITH tokens AS (
    SELECT item_id, split, field, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(content), '[\pL\pN_]{2,}') AS words
          FROM stratified_split UNPIVOT (content FOR field IN (title, description)))
), kept AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY item_id, field ORDER BY place) AS pair
    FROM tokens ANTI JOIN stop_words USING (word)
)
SELECT item_id, split, field, term, count(*) AS occurrences
FROM kept UNPIVOT (term FOR kind IN (word, pair))
GROUP BY ALL
