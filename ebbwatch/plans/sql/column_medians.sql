-- Each numeric feature's median over the labelled customers.
-- uses: numeric_values
SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_missing, median(value) AS median
FROM numeric_values
WHERE churn IS NOT NULL
GROUP BY feature
