-- Each model's latest valid score per customer, and how many valid scores it issued.
SELECT model, id, row_no, scored_at, score, CAST(score > 0.5 AS INT) AS prediction,
  count(*) OVER (PARTITION BY model, id) AS n_scores
FROM scorecard_log
WHERE model IS NOT NULL AND id IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)
QUALIFY row_no = max(row_no) OVER (PARTITION BY model, id)
