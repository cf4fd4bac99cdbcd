-- Each feature's population stability index between labelled and unlabelled customers.
-- uses: all_features, numeric_values
WITH sizes AS (
  SELECT count(churn) AS n_labelled, count(*) - count(churn) AS n_unlabelled FROM all_features
), sorted AS (
  SELECT feature, list(value ORDER BY value) AS items
  FROM numeric_values WHERE churn IS NOT NULL AND value IS NOT NULL GROUP BY feature
), edges AS (
  SELECT feature, [items[(k * len(items) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
), levels AS (
  SELECT feature, churn, level, count(churn) OVER (PARTITION BY feature, level) AS n_holders
  FROM all_features UNPIVOT INCLUDE NULLS (level FOR feature IN (activity_code, sales_channel, signup_offer))
), placed AS (
  SELECT feature, churn, if(value IS NULL, NULL, CAST(len(
    [e FOR e IN coalesce(edges, []) IF value - e > 1e-9 * greatest(abs(value), abs(e))]
  ) AS VARCHAR)) AS bin
  FROM numeric_values LEFT JOIN edges USING (feature)
  UNION ALL
  SELECT feature, churn,
    CASE WHEN level IS NULL THEN NULL
      WHEN n_holders > 0 AND 100 * n_holders >= n_labelled THEN 'level ' || level
      ELSE 'other' END
  FROM levels, sizes
), shares AS (
  SELECT feature, n_labelled, n_unlabelled, count(*) OVER (PARTITION BY feature) AS n_bins,
    (count(churn) + 0.5) / (n_labelled + 0.5 * n_bins) AS p,
    (count(*) - count(churn) + 0.5) / (n_unlabelled + 0.5 * n_bins) AS q
  FROM placed, sizes
  GROUP BY feature, bin, n_labelled, n_unlabelled
)
SELECT feature, n_labelled, n_unlabelled, CAST(n_bins AS INT) AS n_bins,
  if(least(n_labelled, n_unlabelled) > 0, sum((p - q) * ln(p / q)), NULL) AS psi
FROM shares
GROUP BY feature, n_labelled, n_unlabelled, n_bins
