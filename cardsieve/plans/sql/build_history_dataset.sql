-- Standardised history features, split at the training file's last time.
WITH bounded AS (
    SELECT *, (trans_date_trans_time <= max(trans_date_trans_time) FILTER (source = 'txn_train') OVER ()) IS TRUE
        AS early
    FROM all_features),
divided AS (
    SELECT source, row_id, CASE
        WHEN NOT early THEN 'test'
        WHEN 5 * (count(*) OVER (PARTITION BY early ORDER BY trans_date_trans_time) - 1)
            >= 4 * (count(*) OVER (PARTITION BY early) - 1) THEN 'validation'
        ELSE 'train' END AS split,
        is_fraud, card_txn_1h, card_txn_24h, card_amt_ratio, card_amt_dev, card_hours_since_last,
        card_dist_from_home_km, card_category_seen, card_is_new
    FROM bounded)
SELECT source, row_id, split, is_fraud, coalesce(
        (COLUMNS('^card_')
            - avg(COLUMNS('^card_')) FILTER (split = 'train') OVER ())
        / coalesce(nullif(
            stddev_pop(COLUMNS('^card_')) FILTER (split = 'train') OVER (), 0), 1), 0)
FROM divided
