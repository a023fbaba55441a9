-- uses: listing_mart
SELECT text_risk_score, price_risk_score, total_risk_score, risk_category, count(*) AS listings,
       count(*) / (SELECT count(*) FROM listing_mart) AS share, median(price) AS median_price
FROM listing_mart
GROUP BY text_risk_score, price_risk_score, total_risk_score, risk_category
