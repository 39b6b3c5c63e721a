-- Each transaction of the feed once.
SELECT trans_num, delivery_id, arrived_at, trans_date_trans_time, cc_num, merchant, category, amt
FROM accepted_deliveries
