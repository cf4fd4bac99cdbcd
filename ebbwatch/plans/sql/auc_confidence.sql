-- Each model's AUC with its 95% interval, from every customer's share of correct pairs.
-- uses: judged_scores
WITH placed AS (
  SELECT model, churn,
    if(churn = 1,
      (sum(1 - churn) OVER rising - sum(1 - churn) OVER tied / 2) / nullif(sum(1 - churn) OVER whole, 0),
      (sum(churn) OVER falling - sum(churn) OVER tied / 2) / nullif(sum(churn) OVER whole, 0)
    ) AS correct
  FROM judged_scores
  WINDOW whole AS (PARTITION BY model),
    tied AS (PARTITION BY model, score),
    rising AS (PARTITION BY model ORDER BY score),
    falling AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, avg(correct) FILTER (churn = 1) AS auc,
  sqrt(var_samp(correct) FILTER (churn = 1) / sum(churn)
     + var_samp(correct) FILTER (churn = 0) / sum(1 - churn)) AS standard_error,
  if(standard_error IS NULL, NULL, greatest(auc - 1.959963984540054 * standard_error, 0)) AS lower,
  if(standard_error IS NULL, NULL, least(auc + 1.959963984540054 * standard_error, 1)) AS upper
FROM placed
GROUP BY model
