-- Five equal validation blocks, counted back from the last row.
WITH placed AS (
    SELECT row_id, row_number() OVER (ORDER BY trans_date_trans_time, row_id) - 1 AS time_index, count(*) OVER () AS n
    FROM clean_transactions WHERE source = 'txn_train')
SELECT row_id, time_index, greatest(5 - (n - 1 - time_index) // nullif(n // 6, 0), 0)::INT AS valid_fold FROM placed
