-- The fields of each accepted line, also read as numbers and as integers.
-- uses: csv_lines
SELECT *,
  [if(regexp_full_match(f, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *'), TRY_CAST(f AS DOUBLE), NULL)
    FOR f IN fields] AS numbers,
  [if(regexp_full_match(f, ' *[+-]?\d+ *'), TRY_CAST(f AS BIGINT), NULL) FOR f IN fields] AS integers
FROM csv_lines
WHERE status = 'accepted'
