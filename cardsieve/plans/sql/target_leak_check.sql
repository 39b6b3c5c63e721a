-- ROC-AUC of in-fold and of out-of-fold target encoding.
WITH scores AS (
    SELECT 'in_fold' AS method, is_fraud, round(avg(f / n), 12) AS x
    FROM level_cells JOIN train_levels USING (column_name, level)
    WHERE split = 'train' AND column_name <> 'gender' GROUP BY row_id, is_fraud
    UNION ALL
    SELECT 'out_of_fold', is_fraud, round(avg((f + 20 * prior) / (n + 20)), 12)
    FROM other_folds GROUP BY row_id, is_fraud),
ranked AS (
    SELECT *,
        sum(1 - is_fraud) OVER (PARTITION BY method ORDER BY x)
            - sum(1 - is_fraud) OVER (PARTITION BY method, x) / 2 AS beaten
    FROM scores)
SELECT method, count(*) AS n_rows,
    if(count(x) = count(*), sum(is_fraud * beaten) / nullif(sum(is_fraud) * sum(1 - is_fraud), 0), NULL) AS roc_auc
FROM ranked GROUP BY method
