-- The encoded table's shape and each feature's variance.
-- uses: matrix_entries
SELECT feature, count(value) AS n_values, var_pop(value) AS variance,
  count(DISTINCT value) = 1 AS is_constant,
  count(*) AS n_customers, count(*) OVER () AS n_features
FROM matrix_entries
GROUP BY feature
