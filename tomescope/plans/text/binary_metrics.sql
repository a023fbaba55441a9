-- uses: listing_mart
-- Both areas under the curve come from the positives' rank sum, with tied rows at their mean rank.
WITH ranked AS (
    SELECT text_risk_score > 0 AS risky, 10 / (10 + price) AS p, p > 0.5 AS flagged,
           rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS p_rank,
           rank() OVER (ORDER BY flagged) + (count(*) OVER (PARTITION BY flagged) - 1) / 2 AS flag_rank
    FROM listing_mart
    WHERE price IS NOT NULL
)
SELECT count(*) AS listings,
       count(*) FILTER (risky AND flagged) AS tp, count(*) FILTER (NOT risky AND flagged) AS fp,
       count(*) FILTER (NOT risky AND NOT flagged) AS tn, count(*) FILTER (risky AND NOT flagged) AS fn,
       (tp + tn) / greatest(listings, 1) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (avg(p_rank) FILTER (risky) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS auc,
       (avg(flag_rank) FILTER (risky) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS auc_thresholded,
       -avg(ln(greatest(if(risky, p, 1 - p), 1e-15))) AS log_loss
FROM ranked
