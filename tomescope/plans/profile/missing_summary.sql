-- uses: listing_mart
SELECT column_name, missing_count,
       round_even(1000 * missing_count / (SELECT nullif(count(*), 0) FROM listing_mart), 0) / 10 AS missing_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM listing_mart)
      ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
