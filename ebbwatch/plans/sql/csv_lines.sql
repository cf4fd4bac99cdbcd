-- Each archived line with its status and its fields, missing-value tokens made null.
WITH feeds(feed, names) AS (
  VALUES
    ('customers', [
      'id', 'activity_code', 'sales_channel', 'signup_offer', 'has_gas', 'date_activ', 'date_end',
      'cons_12m', 'cons_gas_12m', 'cons_last_month', 'imp_cons', 'net_margin', 'gross_margin',
      'forecast_kwh', 'forecast_bill', 'meter_rent', 'power_kw', 'vat_rate', 'n_products',
      'n_renewals', 'campaign_disc_ele', 'update_count', 'update_note']),
    ('outcomes', ['id', 'churn']),
    ('prices', ['id', 'price_date', 'price_p1_var', 'price_p2_var', 'price_p3_var', 'standing_charge', 'meter_no'])
), split AS (
  SELECT *, [
      if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
      FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS texts
  FROM export_lines JOIN feeds USING (feed)
)
SELECT feed, names, file_name, line_no,
  CASE WHEN line_no = 1 THEN 'header'
       WHEN line = '' THEN 'empty'
       WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quotes'
       WHEN len(texts) > len(names) THEN 'too_long'
       ELSE 'accepted' END AS status,
  [
    if(text IN ('', 'NA', 'N/A', 'n/a', '<NA>', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None',
                '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, text)
    FOR text IN texts
  ] AS fields
FROM split
