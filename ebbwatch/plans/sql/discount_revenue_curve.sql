-- What offering the discount above each cutoff saves and costs.
-- uses: judged_scores, usable_bills
WITH curve AS (
  SELECT model, CAST(pct AS INT) AS cutoff_pct, count(*) FILTER (score > pct / 100) AS n_offered,
    0.8 * coalesce(sum(bill) FILTER (score > pct / 100 AND churn = 1), 0) AS revenue_saved,
    0.2 * coalesce(sum(bill) FILTER (score > pct / 100 AND churn = 0), 0) AS discount_cost,
    revenue_saved - discount_cost AS net_gain
  FROM (SELECT *, unnest(range(101)) AS pct FROM judged_scores JOIN usable_bills USING (id))
  GROUP BY model, pct
), best AS (
  SELECT model, max(cutoff_pct) AS best_pct
  FROM (FROM curve QUALIFY net_gain >= max(net_gain) OVER (PARTITION BY model) - 0.001)
  GROUP BY model
)
SELECT curve.*, cutoff_pct = best_pct AS is_best FROM curve JOIN best USING (model)
