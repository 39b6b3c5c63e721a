-- Out-of-fold ROC-AUC per column and smoothing.
WITH scores AS (
    SELECT column_name, smoothing, is_fraud, round((f + smoothing * prior) / (n + smoothing), 12) AS x
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100, 200, 500]) AS smoothing FROM other_folds)),
ranked AS (
    SELECT *,
        sum(1 - is_fraud) OVER (PARTITION BY column_name, smoothing ORDER BY x)
            - sum(1 - is_fraud) OVER (PARTITION BY column_name, smoothing, x) / 2 AS beaten
    FROM scores),
areas AS (
    SELECT column_name, smoothing, coalesce(sum(is_fraud * beaten) / nullif(sum(is_fraud) * sum(1 - is_fraud), 0), 0.5) AS roc_auc,
        row_number() OVER (PARTITION BY column_name ORDER BY roc_auc DESC, smoothing) = 1 AS chosen
    FROM ranked GROUP BY column_name, smoothing)
SELECT * FROM areas JOIN (
    SELECT column_name, median(n::DOUBLE) AS median_rows_per_level, median(f::DOUBLE) AS median_fraud_per_level
    FROM train_levels GROUP BY column_name
) USING (column_name)
