-- uses: first_seen_ids, classified_responses
WITH runs AS (
    SELECT run_id FROM ingest_runs
    UNION SELECT run_id FROM search_hits
    UNION SELECT run_id FROM item_responses
), answers AS (
    SELECT run_id, item_id, bool_or(reason IS NULL) AS usable FROM classified_responses GROUP BY ALL
), listings AS (
    SELECT run_id, item_id, hits AS found, usable
    FROM first_seen_ids FULL JOIN answers USING (run_id, item_id)
)
SELECT run_id, started_at,
       coalesce(sum(found), 0)::BIGINT AS hits,
       count(found) AS unique_ids,
       count(found) FILTER (usable) AS loaded,
       count(found) FILTER (NOT usable) AS failed,
       count(found) FILTER (usable IS NULL) AS not_fetched,
       count(usable) FILTER (found IS NULL) AS not_queued
FROM runs LEFT JOIN ingest_runs USING (run_id) LEFT JOIN listings USING (run_id)
GROUP BY run_id, started_at
