-- One row per value of the accounts table, as text, and whether it is missing.
SELECT row_no, column_name, position, text, is_numeric,
  text IS NULL OR (is_numeric AND isnan(TRY_CAST(text AS DOUBLE))) AS is_missing
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sme_accounts)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
JOIN (
  SELECT column_name, row_number() OVER () AS position, column_type <> 'VARCHAR' AS is_numeric
  FROM (DESCRIBE sme_accounts)
) USING (column_name)
