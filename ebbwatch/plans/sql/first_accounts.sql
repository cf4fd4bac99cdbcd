-- Each non-null id's first account row.
SELECT DISTINCT ON (id) * FROM sme_accounts WHERE id IS NOT NULL ORDER BY id, row_no
