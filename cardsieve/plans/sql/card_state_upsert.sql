-- The state of every card, built from all rows at once.
WITH placed AS (
    SELECT *, trans_date_trans_time AS t, max(t) OVER (PARTITION BY cc_num) AS latest,
        count(*) OVER (PARTITION BY cc_num) >= 10
            AND row_number() OVER (PARTITION BY cc_num ORDER BY t DESC, source, row_id DESC) <= 50 AS recent
    FROM clean_transactions)
SELECT cc_num, count(*) AS n_txn, min(t) AS first_time, max(t) AS last_time,
    count(*) FILTER (t >= latest - INTERVAL 24 HOUR) AS txn_last_24h, count(DISTINCT category) AS n_categories,
    median(amt) FILTER (recent) AS median_amt, avg(amt) FILTER (recent) AS mean_amt,
    stddev_samp(amt) FILTER (recent) AS std_amt,
    median(merch_lat) FILTER (recent) AS home_lat, median(merch_long) FILTER (recent) AS home_long
FROM placed GROUP BY cc_num
