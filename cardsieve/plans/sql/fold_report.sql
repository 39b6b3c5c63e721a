-- Size and start of both sides of each fold.
SELECT fold, count(*) FILTER (valid_fold < fold) AS n_train_rows,
    min(trans_date_trans_time) FILTER (valid_fold < fold) AS train_starts,
    count(*) FILTER (valid_fold = fold) AS n_valid_rows,
    min(trans_date_trans_time) FILTER (valid_fold = fold) AS valid_starts
FROM (SELECT valid_fold, trans_date_trans_time, unnest([1, 2, 3, 4, 5]) AS fold
      FROM time_series_folds JOIN clean_transactions USING (row_id) WHERE source = 'txn_train')
GROUP BY fold
