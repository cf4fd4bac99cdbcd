-- The labelled customers' sorted levels, and their indicators.
-- uses: category_levels
SELECT *, if(position > 1, column_name || '_' || level, NULL) AS feature
FROM (
  SELECT column_name, level,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INT) AS position,
    count(*) AS n_customers
  FROM category_levels
  WHERE churn IS NOT NULL AND level IS NOT NULL
  GROUP BY column_name, level
)
