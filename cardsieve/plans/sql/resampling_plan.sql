-- Class counts under each imbalance strategy.
WITH counts AS (
    SELECT count(*) FILTER (is_fraud = 1) AS f, count(*) FILTER (is_fraud = 0) AS l
    FROM split_rows WHERE split = 'train'),
planned AS (
    SELECT f, l, unnest(['none', 'smote_20', 'under_20', 'under_50', 'under_100']) AS strategy,
        unnest([f, if(f < 2, f, greatest(f, l // 5)), f, f, f]) AS n_fraud,
        unnest([l, l, least(l, 5 * f), least(l, 2 * f), least(l, f)]) AS n_legit
    FROM counts)
SELECT strategy, n_fraud, n_legit, n_fraud + n_legit AS train_rows_seen,
    n_fraud / nullif(train_rows_seen, 0) AS fraud_share, l / greatest(f, 1) AS class_weight
FROM planned
