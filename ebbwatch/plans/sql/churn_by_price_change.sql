-- Churn by the change of price between a customer's first and last priced month.
-- uses: dated_prices, customer_rows
WITH monthly AS (
  SELECT id, price_month, avg(price_p1_var) AS price
  FROM dated_prices
  WHERE isfinite(price_p1_var) AND price_p1_var > 0
  GROUP BY id, price_month
), changes AS (
  SELECT id, 100 * (last(price ORDER BY price_month) / first(price ORDER BY price_month) - 1) AS pct
  FROM monthly
  GROUP BY id
  HAVING count(*) > 1
)
SELECT CAST(2 * floor(round(pct, 6) / 2) AS BIGINT) AS change_pct, count(*) AS n_customers,
  count(*) FILTER (churn = 1) AS n_churned, avg(churn) AS churn_rate
FROM customer_rows LEFT JOIN changes USING (id)
WHERE churn IS NOT NULL
GROUP BY change_pct
