-- Customers beside price statistics, keeping the ids of either side.
-- uses: first_accounts, price_stats
SELECT id, a.row_no IS NOT NULL AS in_accounts, p.n_rows IS NOT NULL AS in_prices,
  date_activ, net_margin, mean_price_p1_var, std_price_p1_var, mean_price_p2_var, std_price_p2_var
FROM first_accounts a FULL JOIN price_stats p USING (id)
