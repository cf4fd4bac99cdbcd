-- The combinations of account columns that are missing together.
-- uses: account_cells
SELECT pattern, n_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM (
  SELECT coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (is_missing), '') AS pattern,
    CAST(count(*) FILTER (is_missing) AS INT) AS n_columns
  FROM account_cells
  GROUP BY row_no
)
GROUP BY pattern, n_columns
