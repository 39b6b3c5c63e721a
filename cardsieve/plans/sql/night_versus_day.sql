-- Fraud rate at night and by day.
SELECT count(*) FILTER (NOT by_day) AS night_rows, count(*) FILTER (by_day) AS day_rows,
    avg(is_fraud) FILTER (NOT by_day) AS night_rate, avg(is_fraud) FILTER (by_day) AS day_rate,
    night_rate / nullif(day_rate, 0) AS night_to_day_ratio
FROM (SELECT is_fraud, hour(trans_date_trans_time) BETWEEN 4 AND 21 AS by_day FROM labelled_rows)
