-- One row per customer and indicator, zeros included.
-- uses: category_levels, category_vocabulary
SELECT id, churn, feature, CAST(c.level IS NOT DISTINCT FROM v.level AS DOUBLE) AS value
FROM category_levels c JOIN category_vocabulary v USING (column_name)
WHERE feature IS NOT NULL
