-- uses: stratified_split
SELECT split, count(label) AS listings,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       100 * positives / nullif(listings, 0) AS risk_pct, negatives / nullif(positives, 0) AS positive_weight
FROM (VALUES ('train'), ('val'), ('test')) splits(split) LEFT JOIN stratified_split USING (split)
GROUP BY split
