-- Average precision and ROC-AUC of each model and split with both classes.
SELECT model, split, sum(f / n_fraud * tp / (tp + fp)) AS pr_auc,
    sum(f * (n_legit - fp + l / 2) / n_fraud / n_legit) AS roc_auc
FROM score_points WHERE n_fraud > 0 AND n_legit > 0 GROUP BY ALL
