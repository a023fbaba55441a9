-- uses: prediction_diagnostics
SELECT (row_number() OVER (ORDER BY abs_error DESC, item_id))::INT AS error_rank, *
FROM prediction_diagnostics
QUALIFY error_rank <= 10
