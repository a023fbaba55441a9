-- uses: classified_responses
SELECT fetch_id, run_id, item_id, http_status, reason FROM classified_responses WHERE reason IS NOT NULL
