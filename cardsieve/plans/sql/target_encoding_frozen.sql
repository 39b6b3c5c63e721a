-- Smoothed train fraud rates for the later rows.
WITH rates AS (
    SELECT source, row_id, split, column_name,
        (coalesce(f, 0) + 20 * (SELECT avg(is_fraud) FROM split_rows WHERE split = 'train')) / (coalesce(n, 0) + 20)
            AS rate
    FROM level_cells LEFT JOIN train_levels USING (column_name, level) WHERE split <> 'train')
PIVOT rates ON column_name IN ('merchant', 'state', 'category') USING min(rate) AS target
