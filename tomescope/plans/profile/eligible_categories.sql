-- uses: model_eligible
SELECT feature, category, price, is_us
FROM (SELECT price, seller_location IS NOT DISTINCT FROM 'US' AS is_us,
             COLUMNS('^(risk_category|currency|condition|seller_location|is_.*|.*_side_story_.*)$')::VARCHAR
      FROM model_eligible)
UNPIVOT (category FOR feature IN (COLUMNS(* EXCLUDE (price, is_us))))
