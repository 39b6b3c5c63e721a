-- Runs of a card's transactions without a gap of more than 30 minutes.
WITH marked AS (
    SELECT cc_num, amt, trans_date_trans_time AS t,
        (t - lag(t) OVER (PARTITION BY cc_num ORDER BY t) > INTERVAL 30 MINUTE) IS TRUE AS after_gap
    FROM accepted_deliveries WHERE cc_num IS NOT NULL AND isfinite(amt) AND amt > 0),
numbered AS (SELECT *, sum(after_gap::INT) OVER (PARTITION BY cc_num ORDER BY t) AS session_no FROM marked)
SELECT cc_num, min(t) AS session_start, max(t) AS last_time, count(*) AS n_txn, sum(amt) AS total_amt,
    max(amt) AS max_amt
FROM numbered GROUP BY cc_num, session_no
