-- The type that fits all values of each feed column.
-- uses: csv_values
SELECT feed, names[i] AS column_name, CAST(i AS INT) AS position,
  CASE WHEN count(fields[i]) > count(numbers[i]) THEN 'string'
       WHEN count(integers[i]) = count(*) THEN 'bigint'
       ELSE 'double' END AS inferred_type,
  count(*) AS n_rows,
  count(*) - count(fields[i]) AS n_missing,
  count(fields[i]) - count(numbers[i]) AS n_not_numeric
FROM (SELECT *, generate_subscripts(names, 1) AS i FROM csv_values)
GROUP BY feed, names, i
