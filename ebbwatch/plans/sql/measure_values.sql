-- One row per labelled customer and raw measure; the value is null unless finite.
-- uses: customer_rows
SELECT measure, churn, if(isfinite(value), CAST(value AS DOUBLE), NULL) AS value
FROM customer_rows
UNPIVOT INCLUDE NULLS (value FOR measure IN (
  cons_12m, cons_gas_12m, cons_last_month, imp_cons, net_margin, gross_margin, forecast_kwh,
  forecast_bill, meter_rent, power_kw, vat_rate, n_products, n_renewals
))
WHERE churn IS NOT NULL
