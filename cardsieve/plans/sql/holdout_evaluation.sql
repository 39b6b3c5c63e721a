-- Test metrics at the validation threshold.
WITH counted AS (
    SELECT model, split, threshold, pr_auc AS validation_pr_auc,
        count(*) FILTER (probability >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (probability >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (probability < threshold AND is_fraud = 1) AS fn,
        count(*) FILTER (probability < threshold AND is_fraud = 0) AS tn
    FROM usable_scores JOIN evaluate_models USING (model)
    WHERE split = 'test' AND threshold IS NOT NULL GROUP BY ALL)
SELECT model, tp + fp + fn + tn AS n_rows, tp + fn AS n_fraud, pr_auc, roc_auc, threshold,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, tp, fp, fn, tn,
    pr_auc * n_rows / n_fraud AS lift, pr_auc - validation_pr_auc AS pr_auc_change
FROM counted LEFT JOIN score_areas USING (model, split)
