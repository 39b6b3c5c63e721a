-- Fraud rate and median age per gender and per class.
SELECT dimension, level, count(*) AS n_rows, avg(is_fraud) AS fraud_rate, median(age_days / 365.25) AS median_age
FROM (SELECT is_fraud, age_days, unnest(['gender', 'class']) AS dimension,
          unnest([gender, if(is_fraud = 1, 'fraud', 'legit')]) AS level FROM labelled_rows)
WHERE level IS NOT NULL GROUP BY ALL
