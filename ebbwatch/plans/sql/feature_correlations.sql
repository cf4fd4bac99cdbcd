-- Pearson's coefficient of every two variables over the customers that have both.
-- uses: numeric_values, customer_features
WITH variables AS (
  SELECT id, feature, value FROM numeric_values WHERE churn IS NOT NULL
  UNION ALL SELECT id, 'churn', churn FROM customer_features
), pairs AS (
  SELECT a.feature AS variable_a, b.feature AS variable_b,
    if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
  FROM variables a JOIN variables b ON a.id = b.id AND a.feature < b.feature
)
SELECT variable_a, variable_b, count(x) AS n_pairs,
  if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY variable_a, variable_b
