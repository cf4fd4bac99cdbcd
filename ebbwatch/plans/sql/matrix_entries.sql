-- Every entry of the labelled customers' encoded table, with its gaps.
-- uses: numeric_values, indicator_values
SELECT * FROM (FROM numeric_values UNION ALL FROM indicator_values) WHERE churn IS NOT NULL
