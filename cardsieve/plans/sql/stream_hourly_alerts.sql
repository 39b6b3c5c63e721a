-- Alerts per clock hour.
SELECT clock_hour AS window_start, count(*) AS n_txn, count(alert) AS n_scored, count(*) FILTER (alert) AS n_alerts,
    avg(alert::INT) AS alert_rate
FROM judged_deliveries GROUP BY clock_hour
