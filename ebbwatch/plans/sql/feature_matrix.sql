-- The entries of the encoded table that are null or not zero.
-- uses: matrix_entries
SELECT id, feature, value, churn FROM matrix_entries WHERE value IS DISTINCT FROM 0
