-- Naive Bayes log odds of the unlabelled customers.
-- uses: scaled_values
WITH train AS (FROM scaled_values WHERE churn IS NOT NULL),
classes AS (
  SELECT churn AS class, feature, count(*) AS n, avg(value) AS centre,
    var_pop(value) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(value) AS v FROM train GROUP BY feature)) AS variance
  FROM train
  GROUP BY churn, feature
), joint AS (
  SELECT id, class, ln(max(n)) - fsum(ln(variance) + pow(value - centre, 2) / variance) / 2 AS log_density
  FROM scaled_values JOIN classes USING (feature)
  WHERE churn IS NULL
  GROUP BY id, class
)
SELECT id, sum((2 * class - 1) * log_density) AS log_odds,
  1 / (1 + exp(least(-log_odds, 700))) AS score,
  CAST(log_odds > 0 AS INT) AS prediction
FROM joint
GROUP BY id
