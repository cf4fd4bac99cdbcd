-- Every customer's raw attributes with its tenure and, if known, its outcome.
-- uses: first_accounts, known_outcomes
SELECT a.*, o.churn,
  CASE WHEN regexp_full_match(date_activ, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND date_activ NOT LIKE '0000%'
    THEN floor((epoch(TIMESTAMP '2016-01-01') - epoch(TRY_CAST(date_activ AS TIMESTAMP))) / 86400) / 365.25
  END AS tenure
FROM first_accounts a LEFT JOIN known_outcomes o USING (id)
