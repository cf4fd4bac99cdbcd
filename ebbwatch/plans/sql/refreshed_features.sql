-- The feature table's price columns once all late rows have been merged in.
-- uses: customer_features
SELECT id, churn, coalesce(n, 0) AS n_price_rows,
  mean_price_p1_var, std_price_p1_var, mean_price_p2_var, std_price_p2_var,
  if(latest >= TIMESTAMP '2016-01-01', CAST(date_trunc('month', latest) AS DATE), NULL) AS refreshed_in
FROM customer_features
LEFT JOIN (SELECT id, count(*) AS n, max(loaded_at) AS latest FROM account_prices GROUP BY id) USING (id)
