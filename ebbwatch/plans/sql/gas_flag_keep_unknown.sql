-- The gas flag as '1' or '0', with other tokens kept and marked.
SELECT row_no, id,
  CASE has_gas WHEN 't' THEN '1' WHEN 'f' THEN '0' ELSE has_gas END AS has_gas,
  coalesce(sme_accounts.has_gas NOT IN ('t', 'f'), false) AS is_unknown
FROM sme_accounts
