-- Accepted deliveries with their hour, and whether they raise an alert.
SELECT date_trunc('hour', trans_date_trans_time) AS clock_hour, coalesce(category, 'Unknown') AS category,
    probability >= coalesce((SELECT threshold FROM evaluate_models WHERE model = 'boosted'), 0.5) AS alert
FROM accepted_deliveries LEFT JOIN served_scores USING (trans_num)
