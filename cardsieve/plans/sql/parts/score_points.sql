-- Counts at and above every probability, per model and split.
SELECT model, split, probability AS threshold, sum(is_fraud) AS f, sum(1 - is_fraud) AS l,
    (sum(f) OVER above)::BIGINT AS tp, (sum(l) OVER above)::BIGINT AS fp,
    (sum(f) OVER whole)::BIGINT AS n_fraud, (sum(l) OVER whole)::BIGINT AS n_legit
FROM usable_scores GROUP BY model, split, probability
WINDOW whole AS (PARTITION BY model, split), above AS (PARTITION BY model, split ORDER BY probability DESC)
