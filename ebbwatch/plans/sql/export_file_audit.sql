-- How many lines of each file have each status.
-- uses: csv_lines
SELECT feed, file_name,
  count(*) FILTER (status <> 'header') AS n_lines,
  count(*) FILTER (status = 'empty') AS n_empty,
  count(*) FILTER (status = 'bad_quotes') AS n_bad_quotes,
  count(*) FILTER (status = 'too_long') AS n_too_long,
  count(*) FILTER (status = 'accepted') AS n_accepted,
  count(*) FILTER (status = 'accepted' AND len(fields) < len(names)) AS n_short,
  count(*) FILTER (status = 'accepted' AND fields[1] IS NULL) AS n_missing_id
FROM csv_lines
GROUP BY feed, file_name
