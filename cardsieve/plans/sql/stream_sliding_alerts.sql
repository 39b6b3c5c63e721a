-- Alerts per category in the 24 hours from every full hour.
SELECT clock_hour - to_hours(back) AS window_start, category, window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS n_txn, count(alert) AS n_scored, count(*) FILTER (alert) AS n_alerts, avg(alert::INT) AS alert_rate
FROM (SELECT *, unnest(range(24)) AS back FROM judged_deliveries) GROUP BY window_start, category
