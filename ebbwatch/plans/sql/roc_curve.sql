-- Every point of each model's ROC curve.
-- uses: judged_scores
SELECT DISTINCT model, score AS threshold,
  CAST(sum(churn) OVER from_top AS BIGINT) AS tp,
  CAST(sum(1 - churn) OVER from_top AS BIGINT) AS fp,
  sum(churn) OVER from_top / nullif(sum(churn) OVER (PARTITION BY model), 0) AS tpr,
  sum(1 - churn) OVER from_top / nullif(sum(1 - churn) OVER (PARTITION BY model), 0) AS fpr
FROM judged_scores
WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
