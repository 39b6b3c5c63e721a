-- The votes of the three tree models per validation transaction.
SELECT trans_num, max(is_fraud) AS is_fraud, (count(*) FILTER (probability >= threshold))::INT AS votes,
    (votes >= 2)::INT AS hard_vote, avg(probability) AS soft_vote,
    if(count(pr_auc) = 3, sum(probability * pr_auc) / sum(pr_auc), NULL) AS weighted_vote
FROM usable_scores JOIN evaluate_models USING (model)
WHERE split = 'validation' AND model IN ('boosted', 'leafwise', 'forest')
GROUP BY trans_num HAVING count(*) = 3
