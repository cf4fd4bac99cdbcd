-- One row per customer and numeric feature.
-- uses: all_features
SELECT id, churn, feature, value
FROM (SELECT * EXCLUDE (activity_code, sales_channel, signup_offer) FROM all_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, churn))))
