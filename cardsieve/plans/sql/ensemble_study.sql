-- The metrics of each way of voting.
WITH scores AS (
    SELECT is_fraud, unnest(['hard', 'soft', 'soft_weighted']) AS voting,
        round(unnest([hard_vote, soft_vote, weighted_vote]), 9) AS threshold
    FROM ensemble_votes),
points AS (
    SELECT voting, threshold, sum(is_fraud) AS f, sum(1 - is_fraud) AS l,
        (sum(f) OVER above)::BIGINT AS tp, (sum(l) OVER above)::BIGINT AS fp,
        (sum(f) OVER whole)::BIGINT - tp AS fn, (sum(l) OVER whole)::BIGINT - fp AS tn
    FROM scores WHERE threshold IS NOT NULL GROUP BY voting, threshold
    WINDOW whole AS (PARTITION BY voting), above AS (PARTITION BY voting ORDER BY threshold DESC)),
best AS (
    SELECT voting, sum(f / (tp + fn) * tp / (tp + fp)) OVER (PARTITION BY voting) AS pr_auc,
        sum(f * (tn + l / 2) / (tp + fn) / (fp + tn)) OVER (PARTITION BY voting) AS roc_auc,
        threshold, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1,
        tp, fp, fn, tn
    FROM points WHERE tp + fn > 0 AND fp + tn > 0
    QUALIFY row_number() OVER (PARTITION BY voting ORDER BY f1 DESC, threshold) = 1)
SELECT voting, (SELECT count(threshold) FROM scores s WHERE s.voting = v.voting) AS n_rows, best.* EXCLUDE (voting),
    pr_auc - (SELECT max(pr_auc) FROM evaluate_models WHERE model IN ('boosted', 'leafwise', 'forest')) AS gain
FROM (VALUES ('hard'), ('soft'), ('soft_weighted')) v(voting) LEFT JOIN best USING (voting)
