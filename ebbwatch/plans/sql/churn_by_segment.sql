-- The churn rate of every level against the overall rate.
-- uses: customer_rows
SELECT column_name, level, count(*) AS n_customers, count(*) FILTER (churn = 1) AS n_churned,
  avg(churn) AS churn_rate,
  avg(churn) / nullif((SELECT avg(churn) FROM customer_rows), 0) AS lift
FROM customer_rows
UNPIVOT INCLUDE NULLS (level FOR column_name IN (activity_code, sales_channel, signup_offer, has_gas))
WHERE churn IS NOT NULL
GROUP BY column_name, level
