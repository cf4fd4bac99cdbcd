-- Customers and churners in 50 bins of each measure.
-- uses: measure_values
SELECT measure, CAST(if(lo = hi, 0, least(floor((value - lo) / (hi - lo) * 50), 49)) AS INT) AS bin,
  lo, hi, count(*) AS n_customers, count(*) FILTER (churn = 1) AS n_churned
FROM measure_values
JOIN (SELECT measure, min(value) AS lo, max(value) AS hi FROM measure_values GROUP BY measure) USING (measure)
WHERE value IS NOT NULL
GROUP BY ALL
