-- Fraud rate per hour and per weekday.
SELECT dimension, bucket::INT AS bucket, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud,
    n_fraud / n_rows AS fraud_rate,
    row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate DESC, bucket)::INT AS rate_rank
FROM (SELECT is_fraud, unnest(['hour', 'dayofweek']) AS dimension,
          unnest([hour(trans_date_trans_time), isodow(trans_date_trans_time) - 1]) AS bucket
      FROM labelled_rows WHERE trans_date_trans_time IS NOT NULL)
GROUP BY dimension, bucket
