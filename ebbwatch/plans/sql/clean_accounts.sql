-- One cleaned account row per customer.
-- uses: first_accounts
SELECT id, row_no, activity_code, sales_channel, signup_offer,
  CASE has_gas WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS has_gas,
  if(isfinite(cons_12m) AND cons_12m >= 0, cons_12m, NULL) AS cons_12m,
  if(isfinite(cons_gas_12m) AND cons_gas_12m >= 0, cons_gas_12m, NULL) AS cons_gas_12m,
  if(isfinite(cons_last_month) AND cons_last_month >= 0, cons_last_month, NULL) AS cons_last_month,
  if(isfinite(imp_cons) AND imp_cons >= 0, imp_cons, NULL) AS imp_cons,
  if(isfinite(net_margin), net_margin, NULL) AS net_margin,
  if(isfinite(gross_margin), gross_margin, NULL) AS gross_margin,
  if(isfinite(forecast_kwh), forecast_kwh, NULL) AS forecast_kwh,
  if(isfinite(forecast_bill), forecast_bill, NULL) AS forecast_bill,
  if(isfinite(meter_rent), meter_rent, NULL) AS meter_rent,
  if(isfinite(power_kw), power_kw, NULL) AS power_kw,
  if(isfinite(vat_rate), vat_rate, NULL) AS vat_rate,
  n_products, n_renewals
FROM first_accounts
