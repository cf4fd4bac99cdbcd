-- One row of filled features per customer.
-- uses: filled_values, numeric_values
SELECT *
FROM (
  SELECT id, churn, n_filled, feature, value
  FROM filled_values
  JOIN (SELECT id, CAST(count(*) - count(value) AS INT) AS n_filled FROM numeric_values GROUP BY id) USING (id)
)
PIVOT (max(value) FOR feature IN (
  cons_12m, cons_gas_12m, cons_last_month, imp_cons, net_margin, gross_margin, forecast_kwh,
  forecast_bill, meter_rent, power_kw, vat_rate, n_products, n_renewals, has_gas, mean_price_p1_var,
  std_price_p1_var, mean_price_p2_var, std_price_p2_var, tenure, margin_x_tenure
))
