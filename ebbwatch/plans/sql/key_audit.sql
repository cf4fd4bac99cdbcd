-- Null, repeated and unmatched ids of the three inputs.
WITH ids AS (
  SELECT 'sme_accounts' AS source, id, count(*) AS n FROM sme_accounts GROUP BY id
  UNION ALL SELECT 'churn_outcomes', id, count(*) FROM churn_outcomes GROUP BY id
  UNION ALL SELECT 'account_prices', id, count(*) FROM account_prices GROUP BY id
), located AS (
  SELECT *, list(source) OVER (PARTITION BY id) AS found_in FROM ids
)
SELECT source,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(n) FILTER (id IS NULL), 0) AS BIGINT) AS n_null_ids,
  count(id) AS n_ids,
  count(id) FILTER (n > 1) AS n_repeated_ids,
  coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_id,
  count(id) FILTER (NOT list_contains(found_in, 'sme_accounts')) AS n_without_account,
  count(id) FILTER (NOT list_contains(found_in, 'churn_outcomes')) AS n_without_outcome,
  count(id) FILTER (NOT list_contains(found_in, 'account_prices')) AS n_without_prices
FROM (VALUES ('sme_accounts'), ('churn_outcomes'), ('account_prices')) sources(source)
LEFT JOIN located USING (source)
GROUP BY source
