-- uses: listing_risk_analysis, listing_mart
WITH tested AS (
    SELECT 'analysis' AS layer, 'risk_category' AS column_name, risk_category AS found_value,
           if(risk_category IN ('High Risk', 'Low Risk'), 'pass', 'fail') AS status
    FROM listing_risk_analysis
    UNION ALL
    SELECT 'mart', 'risk_category', risk_category, if(risk_category IN ('High Risk', 'Low Risk'), 'pass', 'fail')
    FROM listing_mart
    UNION ALL
    SELECT 'mart', 'volume_confidence', volume_confidence,
           if(volume_confidence IN ('low', 'medium', 'high'), 'pass', 'fail')
    FROM listing_mart
    UNION ALL
    SELECT 'mart', 'condition', condition,
           if(condition IN ('Acceptable', 'Used', 'Good', 'Very Good', 'Like New', 'New', 'Brand New'),
              'pass', 'warn')
    FROM listing_mart
)
SELECT *, count(*) AS listings FROM tested WHERE found_value IS NOT NULL GROUP BY ALL
