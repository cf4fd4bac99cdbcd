-- The mean, over a model's churners, of the precision at their score.
-- uses: judged_scores
SELECT model, avg(churn) AS churn_rate, avg(precision_here) FILTER (churn = 1) AS average_precision
FROM (SELECT *, avg(churn) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here FROM judged_scores)
GROUP BY model
