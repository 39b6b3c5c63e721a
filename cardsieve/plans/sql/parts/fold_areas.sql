-- Average precision and ROC-AUC of each config and fold with both classes.
WITH ranked AS (
    SELECT *, avg(is_fraud) OVER (PARTITION BY config, fold ORDER BY probability DESC) AS precision_here,
        sum(1 - is_fraud) OVER (PARTITION BY config, fold ORDER BY probability)
            - sum(1 - is_fraud) OVER (PARTITION BY config, fold, probability) / 2 AS beaten
    FROM (SELECT DISTINCT * FROM cv_scores
          WHERE is_fraud IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1))
SELECT config, fold, avg(precision_here) FILTER (is_fraud = 1) AS pr_auc,
    sum(is_fraud * beaten) / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS roc_auc
FROM ranked GROUP BY ALL HAVING count(DISTINCT is_fraud) = 2
