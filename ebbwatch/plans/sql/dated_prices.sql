-- The price rows that have a real date, with the first day of its month.
SELECT *, CAST(date_trunc('month', TRY_CAST(price_date AS TIMESTAMP)) AS DATE) AS price_month
FROM account_prices
WHERE regexp_full_match(price_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND price_date NOT LIKE '0000%'
  AND TRY_CAST(price_date AS TIMESTAMP) IS NOT NULL
