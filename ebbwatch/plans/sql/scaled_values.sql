-- Every customer's features and indicators, standardised by the labelled customers.
-- uses: filled_values, indicator_values
WITH entries AS (FROM filled_values UNION ALL FROM indicator_values),
moments AS (
  SELECT feature,
    if(min(value) = max(value), min(value), avg(value)) AS centre,
    if(min(value) = max(value), 1, stddev_pop(value)) AS divisor
  FROM entries
  WHERE churn IS NOT NULL
  GROUP BY feature
)
SELECT id, churn, feature, (value - centre) / divisor AS value
FROM entries JOIN moments USING (feature)
