-- How the vocabulary encodes each level of an unlabelled customer.
-- uses: category_levels, category_vocabulary
SELECT id, column_name, level,
  CASE WHEN level IS NULL THEN 'missing'
       WHEN position IS NULL THEN 'unseen'
       WHEN position = 1 THEN 'base'
       ELSE 'indicator' END AS status,
  feature
FROM category_levels LEFT JOIN category_vocabulary USING (column_name, level)
WHERE churn IS NULL
