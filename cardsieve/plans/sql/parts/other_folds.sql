-- For each train row and target column: what the other folds hold of its level.
WITH cells AS (
    SELECT *, ((row_id % 5 + 5) % 5)::INT AS fold
    FROM level_cells WHERE split = 'train' AND column_name <> 'gender')
SELECT row_id, fold, is_fraud, column_name, level,
    sum(is_fraud) OVER same_level - sum(is_fraud) OVER same_level_and_fold AS f,
    count(*) OVER same_level - count(*) OVER same_level_and_fold AS n,
    (sum(is_fraud) OVER everything - sum(is_fraud) OVER same_fold)
        / nullif(count(*) OVER everything - count(*) OVER same_fold, 0) AS prior
FROM cells
WINDOW everything AS (PARTITION BY column_name),
    same_fold AS (PARTITION BY column_name, fold),
    same_level AS (PARTITION BY column_name, level),
    same_level_and_fold AS (PARTITION BY column_name, level, fold)
