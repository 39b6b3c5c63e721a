-- The probabilities of the served model.
SELECT DISTINCT trans_num, probability FROM model_scores
WHERE model = 'boosted' AND isfinite(probability) AND probability BETWEEN 0 AND 1
