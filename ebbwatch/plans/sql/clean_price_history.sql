-- One row per meter and month, with the latest usable charges and gaps filled from before.
-- uses: dated_prices
WITH usable AS (
  SELECT * FROM dated_prices WHERE id IS NOT NULL AND meter_no IS NOT NULL
), months AS (
  SELECT id, meter_no,
    CAST(unnest(generate_series(min(price_month), max(price_month), INTERVAL 1 MONTH)) AS DATE) AS price_month
  FROM usable
  GROUP BY id, meter_no
), settled AS (
  SELECT id, meter_no, price_month, charge, first(value ORDER BY loaded_at DESC, value DESC) AS value
  FROM usable UNPIVOT (value FOR charge IN (price_p1_var, price_p2_var, price_p3_var, standing_charge))
  WHERE isfinite(value) AND value >= 0
  GROUP BY ALL
), wanted AS (
  SELECT *, unnest(['price_p1_var', 'price_p2_var', 'price_p3_var', 'standing_charge']) AS charge
  FROM months
), counts AS (
  SELECT id, meter_no, price_month, count(*) AS n_rows FROM usable GROUP BY ALL
), carried AS (
  SELECT w.*, s.value, s.price_month < w.price_month AS is_carried
  FROM wanted w ASOF LEFT JOIN settled s
    ON w.id = s.id AND w.meter_no = s.meter_no AND w.charge = s.charge AND w.price_month >= s.price_month
)
SELECT id, meter_no, price_month,
  max(value) FILTER (charge = 'price_p1_var') AS price_p1_var,
  max(value) FILTER (charge = 'price_p2_var') AS price_p2_var,
  max(value) FILTER (charge = 'price_p3_var') AS price_p3_var,
  max(value) FILTER (charge = 'standing_charge') AS standing_charge,
  coalesce(max(n_rows), 0) AS n_rows,
  CAST(count(*) FILTER (is_carried) AS INT) AS n_carried
FROM carried LEFT JOIN counts USING (id, meter_no, price_month)
GROUP BY id, meter_no, price_month
