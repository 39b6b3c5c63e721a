-- Size, class balance and period of each raw file.
SELECT source, count(*) AS n_rows, count(*) FILTER (is_fraud = 0) AS n_legit,
    count(*) FILTER (is_fraud = 1) AS n_fraud, n_fraud / nullif(n_legit + n_fraud, 0) AS fraud_rate,
    n_legit / nullif(n_fraud, 0) AS legit_per_fraud, 1 - fraud_rate AS always_legit_accuracy,
    min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time
FROM typed_rows GROUP BY source
