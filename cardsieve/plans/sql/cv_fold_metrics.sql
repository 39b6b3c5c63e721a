-- Size and ranking quality of each config and fold.
SELECT *, pr_auc * n_rows / n_fraud AS lift FROM (
    SELECT config, fold, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud
    FROM (SELECT DISTINCT * FROM cv_scores
          WHERE is_fraud IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1)
    GROUP BY config, fold
) LEFT JOIN fold_areas USING (config, fold)
