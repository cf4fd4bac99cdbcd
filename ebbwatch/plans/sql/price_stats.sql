-- Each id's price level and volatility.
SELECT id, count(*) AS n_rows,
  CASE WHEN NOT bool_or(isinf(price_p1_var)) THEN avg(p1) END AS mean_price_p1_var,
  CASE WHEN NOT bool_or(isinf(price_p1_var)) THEN stddev_samp(p1) END AS std_price_p1_var,
  CASE WHEN NOT bool_or(isinf(price_p2_var)) THEN avg(p2) END AS mean_price_p2_var,
  CASE WHEN NOT bool_or(isinf(price_p2_var)) THEN stddev_samp(p2) END AS std_price_p2_var
FROM (
  SELECT *,
    if(isfinite(price_p1_var), price_p1_var, NULL) AS p1,
    if(isfinite(price_p2_var), price_p2_var, NULL) AS p2
  FROM account_prices
  WHERE id IS NOT NULL
)
GROUP BY id
