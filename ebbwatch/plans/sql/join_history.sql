-- Every account row with each of its price rows.
SELECT a.*, p.* EXCLUDE (id)
FROM sme_accounts a LEFT JOIN account_prices p ON a.id IS NOT DISTINCT FROM p.id
