-- The ids whose first outcome row says 0 or 1.
SELECT id, row_no, churn
FROM (SELECT DISTINCT ON (id) * FROM churn_outcomes WHERE id IS NOT NULL ORDER BY id, row_no)
WHERE churn IN (0, 1)
