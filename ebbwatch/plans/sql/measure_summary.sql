-- Each measure's distribution among churners and among stayers.
-- uses: measure_values
SELECT measure, churn, count(*) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM measure_values
WHERE value IS NOT NULL
GROUP BY measure, churn
