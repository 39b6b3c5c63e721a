-- A training-file row is validation if its ties reach position 0.8 * (n - 1).
SELECT source, row_id, trans_date_trans_time, is_fraud, CASE
    WHEN source = 'txn_test' THEN 'test'
    WHEN 5 * (count(*) OVER (PARTITION BY source ORDER BY trans_date_trans_time) - 1)
        >= 4 * (count(*) OVER (PARTITION BY source) - 1) THEN 'validation'
    ELSE 'train' END AS split
FROM clean_transactions
