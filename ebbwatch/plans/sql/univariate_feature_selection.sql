-- Each feature's analysis-of-variance statistic for the two classes.
-- uses: filled_values, indicator_values
WITH entries AS (
  SELECT *,
    avg(value) OVER (PARTITION BY feature) AS overall,
    avg(value) OVER class AS centre,
    min(value) OVER class = max(value) OVER class AS is_flat
  FROM (FROM filled_values UNION ALL FROM indicator_values)
  WHERE churn IS NOT NULL
  WINDOW class AS (PARTITION BY feature, churn)
)
SELECT feature,
  CASE WHEN count(DISTINCT value) < 2 OR count(DISTINCT churn) < 2 OR count(*) < 3 THEN NULL
       WHEN bool_and(is_flat) THEN CAST('inf' AS DOUBLE)
       ELSE sum(pow(centre - overall, 2)) / (sum(pow(value - centre, 2)) / (count(*) - 2))
  END AS f_score,
  coalesce(f_score > 3.84, false) AS selected
FROM entries
GROUP BY feature
