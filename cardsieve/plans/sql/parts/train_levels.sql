-- The levels of the train split, with their place in the one-hot block.
SELECT column_name, level, count(*) AS n, sum(is_fraud) AS f,
    row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS level_index,
    row_number() OVER (
        ORDER BY list_position(['category', 'gender', 'state', 'merchant'], column_name), level) - 1 AS place
FROM level_cells WHERE split = 'train' GROUP BY column_name, level
