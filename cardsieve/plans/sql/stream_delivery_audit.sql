-- Deliveries per day and outcome.
SELECT arrived_at::DATE AS arrival_date, CASE
    WHEN trans_num IS NULL OR trans_date_trans_time IS NULL THEN 'incomplete'
    WHEN trans_date_trans_time > arrived_at THEN 'future'
    WHEN trans_date_trans_time < arrived_at - INTERVAL 24 HOUR THEN 'late'
    WHEN delivery_id IN (SELECT delivery_id FROM accepted_deliveries) THEN 'accepted'
    ELSE 'repeat' END AS outcome, count(*) AS n_deliveries
FROM txn_feed GROUP BY arrival_date, outcome
