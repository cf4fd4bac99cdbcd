-- Each model's confusion counts and rates.
-- uses: judged_scores
SELECT model,
  count(*) FILTER (churn = 1 AND prediction = 1) AS tp,
  count(*) FILTER (churn = 0 AND prediction = 1) AS fp,
  count(*) FILTER (churn = 0 AND prediction = 0) AS tn,
  count(*) FILTER (churn = 1 AND prediction = 0) AS fn,
  (tp + tn) / count(*) AS accuracy,
  2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
  tp / greatest(tp + fp, 1) AS "precision",
  tp / greatest(tp + fn, 1) AS recall
FROM judged_scores
GROUP BY model
