-- The models ranked by AUC.
-- uses: roc_auc, classification_metrics
SELECT model, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model) AS INT) AS rank,
  n_positive + n_negative AS n_scored, auc, accuracy, f1, "precision", recall
FROM roc_auc JOIN classification_metrics USING (model)
