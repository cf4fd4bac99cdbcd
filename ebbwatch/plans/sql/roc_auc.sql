-- Each model's AUC, from the positives' rank sum.
-- uses: judged_scores
SELECT model, count(*) FILTER (churn = 1) AS n_positive, count(*) FILTER (churn = 0) AS n_negative,
  (sum(mid_rank * churn) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
  SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
    + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
  FROM judged_scores
)
GROUP BY model
