-- Ranking quality per model and week.
WITH dated AS (
    SELECT model, date_trunc('week', trans_date_trans_time)::DATE AS week_start, is_fraud, probability
    FROM usable_scores JOIN first_deliveries USING (trans_num) WHERE trans_date_trans_time <= arrived_at),
ranked AS (
    SELECT *, avg(is_fraud) OVER (PARTITION BY model, week_start ORDER BY probability DESC) AS precision_here,
        sum(1 - is_fraud) OVER (PARTITION BY model, week_start ORDER BY probability)
            - sum(1 - is_fraud) OVER (PARTITION BY model, week_start, probability) / 2 AS beaten
    FROM dated)
SELECT model, week_start, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
    if(n_fraud < n_rows, avg(precision_here) FILTER (is_fraud = 1), NULL) AS pr_auc,
    sum(is_fraud * beaten) / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS roc_auc, pr_auc / fraud_rate AS lift
FROM ranked GROUP BY model, week_start
