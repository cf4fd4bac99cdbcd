-- The feature row of every customer, labelled or not.
-- uses: clean_accounts, customer_rows, price_stats
SELECT id, r.churn,
  c.* EXCLUDE (id, row_no, has_gas, n_products, n_renewals),
  CAST(c.n_products AS DOUBLE) AS n_products,
  CAST(c.n_renewals AS DOUBLE) AS n_renewals,
  CAST(c.has_gas AS DOUBLE) AS has_gas,
  p.* EXCLUDE (id, n_rows),
  r.tenure,
  c.net_margin * r.tenure AS margin_x_tenure
FROM clean_accounts c JOIN customer_rows r USING (id) LEFT JOIN price_stats p USING (id)
