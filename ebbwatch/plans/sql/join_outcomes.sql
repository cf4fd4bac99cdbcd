-- Every pair of an account row and an outcome row with the same id.
SELECT a.row_no AS row_no_x, a.* EXCLUDE (row_no), o.row_no AS row_no_y, o.churn
FROM sme_accounts a JOIN churn_outcomes o ON a.id IS NOT DISTINCT FROM o.id
