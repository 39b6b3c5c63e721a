-- Each valid record against all stored rows of its card up to its time.
WITH past AS (
    SELECT request_id, record_no, c.amt, c.merch_lat, c.merch_long, c.category = r.category AS same_category,
        epoch(r.trans_date_trans_time - c.trans_date_trans_time) / 3600 AS hours,
        row_number() OVER (PARTITION BY request_id, record_no ORDER BY hours, source, row_id DESC) <= 50 AS recent
    FROM valid_records r
    LEFT JOIN clean_transactions c ON c.cc_num = r.cc_num AND c.trans_date_trans_time <= r.trans_date_trans_time),
habits AS (
    SELECT request_id, record_no, count(hours) AS n, min(hours) AS quiet, bool_or(same_category) AS seen,
        count(*) FILTER (hours <= 1) AS card_txn_1h, count(*) FILTER (hours <= 24) AS card_txn_24h,
        median(amt) FILTER (recent) AS usual, avg(amt) FILTER (recent) AS mean, stddev_samp(amt) FILTER (recent) AS std,
        min(amt) FILTER (recent) < max(amt) FILTER (recent) AS varies,
        median(merch_lat) FILTER (recent) AS home_lat, median(merch_long) FILTER (recent) AS home_long
    FROM past GROUP BY request_id, record_no)
SELECT request_id, record_no, cc_num, card_txn_1h, card_txn_24h,
    if(n >= 10, amt / usual, 0) AS card_amt_ratio,
    if(n >= 10 AND varies, abs(amt - mean) / std, 0) AS card_amt_dev,
    coalesce(quiet, 0) AS card_hours_since_last,
    if(n >= 10, 2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - home_lat) / 2) ** 2
        + cos(radians(home_lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - home_long) / 2) ** 2))), 0)
        AS card_dist_from_home_km,
    (seen IS TRUE)::INT AS card_category_seen, (card_txn_24h = 0)::INT AS card_is_new
FROM valid_records JOIN habits USING (request_id, record_no)
