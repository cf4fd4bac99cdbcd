-- Missing, infinite, negative and unparsable values of every input column.
-- uses: account_cells
WITH cells AS (
  SELECT 'sme_accounts' AS source, column_name, text, is_numeric FROM account_cells
  UNION ALL
  SELECT 'churn_outcomes', column_name, text, column_name = 'churn'
  FROM (SELECT CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM churn_outcomes)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'account_prices', column_name, text, column_name NOT IN ('id', 'price_date')
  FROM (SELECT CAST(COLUMNS(* EXCLUDE (loaded_at)) AS VARCHAR) FROM account_prices)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), typed AS (
  SELECT *, if(is_numeric, TRY_CAST(text AS DOUBLE), NULL) AS number,
    regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND text NOT LIKE '0000%' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL AS is_date
  FROM cells
)
SELECT source, column_name, count(*) AS n_rows,
  count(*) FILTER (text IS NULL OR isnan(number)) AS n_missing,
  n_missing / n_rows AS missing_share,
  count(*) FILTER (isinf(number)) AS n_infinite,
  count(*) FILTER (isfinite(number) AND number < 0) AS n_negative,
  count(text) FILTER (column_name IN ('date_activ', 'date_end', 'price_date') AND NOT is_date) AS n_bad_dates
FROM typed
GROUP BY source, column_name
