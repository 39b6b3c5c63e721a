-- The first timely delivery of each transaction of the feed.
SELECT * FROM txn_feed
WHERE trans_num IS NOT NULL
    AND trans_date_trans_time BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at, delivery_id) = 1
