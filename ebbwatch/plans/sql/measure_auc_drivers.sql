-- Each measure's AUC, from the churners' rank sum.
-- uses: measure_values
SELECT measure,
  count(value) FILTER (churn = 1) AS n_positive,
  count(value) FILTER (churn = 0) AS n_negative,
  (sum(mid_rank) FILTER (churn = 1 AND value IS NOT NULL) - n_positive * (n_positive + 1) / 2)
    / nullif(n_positive * n_negative, 0) AS auc,
  CASE WHEN auc > 0.5 THEN 'higher' WHEN auc < 0.5 THEN 'lower' ELSE 'none' END AS direction
FROM (
  SELECT *, rank() OVER (PARTITION BY measure ORDER BY value NULLS LAST)
    + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS mid_rank
  FROM measure_values
)
GROUP BY measure
