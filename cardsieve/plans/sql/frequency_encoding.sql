-- The train count of every level, or that of the commonest for an unseen one.
WITH counted AS (
    SELECT column_name, level, n IS NOT NULL AS known, level_index::INT AS level_index,
        coalesce(n, max(n) OVER (PARTITION BY column_name), 0) AS encoded_count,
        sum(n) OVER (PARTITION BY column_name) AS total
    FROM (SELECT DISTINCT column_name, level FROM level_cells) LEFT JOIN train_levels USING (column_name, level))
SELECT * EXCLUDE (total), coalesce(encoded_count / total, 0) AS encoded_share FROM counted
