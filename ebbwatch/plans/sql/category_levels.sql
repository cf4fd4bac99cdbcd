-- One row per customer and category.
-- uses: customer_rows
SELECT id, churn, column_name, level
FROM customer_rows
UNPIVOT INCLUDE NULLS (level FOR column_name IN (activity_code, sales_channel, signup_offer))
