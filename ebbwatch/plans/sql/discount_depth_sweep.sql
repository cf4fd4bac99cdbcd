-- The offers at each depth of discount, with the gain expected and the gain realised.
-- uses: judged_scores, usable_bills
SELECT model, CAST(pct AS INT) AS discount_pct,
  count(*) FILTER (offered) AS n_offered,
  coalesce(sum(bill * (score - pct / 100)) FILTER (offered), 0) AS expected_gain,
  coalesce(sum(bill * (churn - pct / 100)) FILTER (offered), 0) AS realised_gain
FROM (
  SELECT *, bill > 0 AND score > pct / 100 AS offered
  FROM (SELECT *, unnest(range(5, 51, 5)) AS pct FROM judged_scores JOIN usable_bills USING (id))
)
GROUP BY model, pct
