-- Counts and gaps over each row's earlier rows of the same card.
WITH placed AS (
    SELECT *, trans_date_trans_time AS t,
        row_number() OVER (PARTITION BY cc_num, t ORDER BY source, row_id DESC) AS self_and_later_ties
    FROM clean_transactions)
SELECT source, row_id, cc_num,
    count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE INTERVAL 1 HOUR PRECEDING) - self_and_later_ties
        AS card_txn_1h,
    count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE INTERVAL 24 HOUR PRECEDING) - self_and_later_ties
        AS card_txn_24h,
    coalesce(epoch(t - lag(t) OVER card) / 3600, 0) AS card_hours_since_last,
    (row_number() OVER (PARTITION BY cc_num, category ORDER BY t, source DESC, row_id) > 1)::INT
        AS card_category_seen,
    (card_txn_24h = 0)::INT AS card_is_new,
    (row_number() OVER card = 1)::INT AS card_first_seen
FROM placed WINDOW card AS (PARTITION BY cc_num ORDER BY t, source DESC, row_id)
