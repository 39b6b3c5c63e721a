-- Values of the later splits that the train split lacks.
WITH cells AS (
    SELECT split, column_name, level FROM level_cells
    UNION ALL SELECT split, 'cc_num', cc_num::VARCHAR FROM split_rows),
marked AS (SELECT *, NOT bool_or(split = 'train') OVER (PARTITION BY column_name, level) AS unseen FROM cells)
SELECT split, column_name, count(DISTINCT level) AS n_levels, count(DISTINCT level) FILTER (unseen) AS n_unseen_levels,
    count(*) AS n_rows, count(*) FILTER (unseen) AS n_unseen_rows, 1 - n_unseen_rows / n_rows AS seen_share
FROM marked WHERE split <> 'train' GROUP BY split, column_name
