-- The customers for whom the discount pays, most valuable first.
-- uses: latest_scores, usable_bills
SELECT *, row_number() OVER by_gain AS priority, sum(expected_gain) OVER by_gain AS cumulative_gain
FROM (
  SELECT model, id, score, bill, bill * (score - 0.2) AS expected_gain
  FROM latest_scores JOIN usable_bills USING (id)
)
WHERE expected_gain > 0
WINDOW by_gain AS (PARTITION BY model ORDER BY expected_gain DESC, id)
