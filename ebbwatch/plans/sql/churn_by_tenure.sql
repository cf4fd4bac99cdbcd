-- Churn and accumulated margin by whole years of tenure.
-- uses: customer_features
SELECT CAST(floor(tenure) AS INT) AS tenure_years, count(*) AS n_customers,
  count(*) FILTER (churn = 1) AS n_churned, avg(churn) AS churn_rate,
  avg(margin_x_tenure) AS mean_margin_x_tenure
FROM customer_features
GROUP BY tenure_years
