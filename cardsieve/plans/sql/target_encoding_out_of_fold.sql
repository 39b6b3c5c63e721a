-- Smoothed fraud rates of the other folds for the train rows.
PIVOT (SELECT row_id, fold, column_name, (f + 20 * prior) / (n + 20) AS rate FROM other_folds)
ON column_name IN ('merchant', 'state', 'category') USING min(rate) AS target
