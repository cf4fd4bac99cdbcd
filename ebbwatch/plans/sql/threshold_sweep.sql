-- Precision, recall and F1 at a hundred cutoffs.
-- uses: judged_scores
SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, cutoff_pct DESC) = 1 AS is_best
FROM (
  SELECT model, CAST(pct AS INT) AS cutoff_pct,
    count(*) FILTER (churn = 1 AND score > pct / 100) AS tp,
    count(*) FILTER (churn = 0 AND score > pct / 100) AS fp,
    count(*) FILTER (churn = 1 AND score <= pct / 100) AS fn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
  FROM (SELECT *, unnest(range(100)) AS pct FROM judged_scores)
  GROUP BY model, pct
)
