-- uses: classified_responses
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (reason IS NULL) AS processed,
       count(*) FILTER (reason = 'no_response') AS no_response,
       count(*) FILTER (reason = 'http_error') AS http_error,
       count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'no_item_id') AS no_item_id
FROM classified_responses
GROUP BY hour_start
