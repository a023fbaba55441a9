-- uses: model_eligible
SELECT seller_location IS NOT DISTINCT FROM 'US' AS is_us, count(*) AS listings,
       avg(is_special_edition::INT) AS special_edition_rate, avg(is_boxset::INT) AS boxset_rate,
       avg(volume_count) AS mean_volume_count
FROM model_eligible
GROUP BY is_us
