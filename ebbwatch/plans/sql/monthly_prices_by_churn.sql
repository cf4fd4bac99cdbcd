-- The monthly mean of customers' mean prices, for churners and stayers.
-- uses: dated_prices, customer_rows
SELECT price_month, churn, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_customers,
  avg(p1) AS mean_price_p1_var, avg(p2) AS mean_price_p2_var
FROM (
  SELECT price_month, churn, id, count(*) AS n,
    avg(price_p1_var) FILTER (isfinite(price_p1_var)) AS p1,
    avg(price_p2_var) FILTER (isfinite(price_p2_var)) AS p2
  FROM dated_prices JOIN customer_rows USING (id)
  WHERE churn IS NOT NULL
  GROUP BY ALL
)
GROUP BY price_month, churn
