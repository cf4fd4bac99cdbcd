-- Every customer's numeric values, with gaps filled by the labelled customers' medians.
-- uses: numeric_values, column_medians
SELECT id, churn, feature, coalesce(value, median) AS value
FROM numeric_values JOIN column_medians USING (feature)
