-- Validation metrics of every model at its best F1.
WITH best AS (
    SELECT model, pr_auc, roc_auc, threshold, tp / (tp + fp) AS precision, tp / n_fraud AS recall,
        2 * tp / (tp + fp + n_fraud) AS f1, tp, fp, n_fraud - tp AS fn, n_legit - fp AS tn, tp + fp AS flagged,
        pr_auc * (n_fraud + n_legit) / n_fraud AS lift
    FROM score_points JOIN score_areas USING (model, split) WHERE split = 'validation'
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1)
SELECT * FROM (
    SELECT model, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud
    FROM usable_scores WHERE split = 'validation' GROUP BY model
) LEFT JOIN best USING (model)
