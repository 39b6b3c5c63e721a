-- Level and spread of each config over its folds.
SELECT config, count(*)::INT AS n_folds, avg(pr_auc) AS mean_pr_auc, stddev_samp(pr_auc) AS std_pr_auc,
    min(pr_auc) AS min_pr_auc, max(pr_auc) AS max_pr_auc, avg(roc_auc) AS mean_roc_auc,
    row_number() OVER (ORDER BY round(mean_pr_auc, 9) DESC, config)::INT AS config_rank
FROM fold_areas GROUP BY config
