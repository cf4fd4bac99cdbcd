-- The latest scores of customers whose outcome is known.
-- uses: latest_scores, known_outcomes
SELECT model, id, score, prediction, churn FROM latest_scores JOIN known_outcomes USING (id)
