-- Churners reached in each tenth of a model's ranking.
-- uses: judged_scores
SELECT model, decile, count(*) AS n_customers, count(*) FILTER (churn = 1) AS n_churned,
  avg(score) AS mean_score,
  avg(churn) / nullif(max(overall_rate), 0) AS lift,
  sum(sum(churn)) OVER (PARTITION BY model ORDER BY decile)
    / nullif(sum(sum(churn)) OVER (PARTITION BY model), 0) AS captured_share
FROM (
  SELECT *, avg(churn) OVER (PARTITION BY model) AS overall_rate,
    CAST(10 * (row_number() OVER (PARTITION BY model ORDER BY score DESC, id) - 1)
      // count(*) OVER (PARTITION BY model) + 1 AS INT) AS decile
  FROM judged_scores
)
GROUP BY model, decile
