-- uses: train_listings
WITH cells AS (
    SELECT candidate, x, fold, price
    FROM (SELECT fold, price, COLUMNS(* EXCLUDE (item_id, title, price, split, fold))::VARCHAR FROM train_listings)
    UNPIVOT (x FOR candidate IN (COLUMNS(* EXCLUDE (fold, price))))
), outside AS (
    SELECT candidate, x, unnest(list_filter(range(5), lambda other: other <> cells.fold)) AS fold, price FROM cells
), scores AS (
    SELECT candidate, -avg(abs(price - coalesce(by_value, overall))) AS score
    FROM cells
    JOIN (SELECT candidate, fold, median(price) AS overall FROM outside GROUP BY ALL) USING (candidate, fold)
    LEFT JOIN (SELECT candidate, x, fold, median(price) AS by_value FROM outside GROUP BY ALL)
        USING (candidate, x, fold)
    GROUP BY candidate, fold
), bands AS (
    SELECT candidate, avg(score) AS mean_score, stddev_pop(score) AS std_score, min(score) AS min_score,
           max(score) AS max_score, max(score) - min(score) AS score_range,
           (rank() OVER (ORDER BY round(avg(score), 6) DESC))::INT AS score_rank
    FROM scores
    GROUP BY candidate
)
SELECT *, abs(mean_score - first_value(mean_score) OVER best) <= std_score + first_value(std_score) OVER best
              AS overlaps_best
FROM bands
WINDOW best AS (ORDER BY score_rank, candidate)
