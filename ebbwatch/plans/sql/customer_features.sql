-- The feature rows of labelled customers.
-- uses: all_features
SELECT * FROM all_features WHERE churn IS NOT NULL
