-- Per-class test metrics and their averages.
WITH classes AS (
    SELECT model, 'fraud' AS report_row, precision, recall, f1, tp + fn AS support, (tp + tn) / n_rows AS accuracy
    FROM holdout_evaluation
    UNION ALL
    SELECT model, 'legit', tn / greatest(tn + fn, 1), tn / greatest(tn + fp, 1),
        2 * tn / greatest(2 * tn + fp + fn, 1), tn + fp, (tp + tn) / n_rows
    FROM holdout_evaluation)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model, accuracy
UNION ALL
SELECT model, 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model, accuracy
