-- Test scores judged at the validation threshold.
SELECT DISTINCT trans_num, model, round(probability, 6) AS fraud_probability, threshold,
    if(probability >= threshold, 'fraud', 'legitimate') AS prediction, probability >= threshold AS flagged_for_review,
    CASE WHEN probability >= threshold THEN 'high' WHEN probability >= threshold * 0.4 THEN 'medium' ELSE 'low' END
        AS risk_band
FROM model_scores JOIN evaluate_models USING (model)
WHERE split = 'test' AND isfinite(probability) AND probability BETWEEN 0 AND 1 AND threshold IS NOT NULL
