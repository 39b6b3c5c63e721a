-- The largest threshold that reaches each recall floor.
SELECT model, min_recall_percent, threshold, tp, tp + fp AS flagged, tp / n_fraud AS recall,
    tp / flagged AS precision, flagged / (n_fraud + n_legit) AS alert_rate
FROM (SELECT *, unnest([50, 80, 90, 95, 100]) AS min_recall_percent FROM score_points)
WHERE split = 'validation' AND n_fraud > 0 AND 100 * tp >= min_recall_percent * n_fraud
QUALIFY threshold = max(threshold) OVER (PARTITION BY model, min_recall_percent)
