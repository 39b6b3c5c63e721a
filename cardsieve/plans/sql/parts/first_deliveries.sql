-- The first delivery of each transaction of the feed.
SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at, delivery_id) = 1
