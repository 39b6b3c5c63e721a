-- Logged scores with a label and a probability, each once.
SELECT DISTINCT * FROM model_scores
WHERE is_fraud IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
