-- Raw training rows with a label, and the cardholder's age in days.
SELECT *, trans_date_trans_time::DATE - dob AS age_days
FROM typed_rows WHERE source = 'txn_train' AND is_fraud IN (0, 1)
