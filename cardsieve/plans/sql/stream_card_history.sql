-- History features over the usable accepted deliveries.
WITH usable AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category), trans_date_trans_time AS t
    FROM accepted_deliveries
    WHERE cc_num IS NOT NULL AND isfinite(amt + merch_lat + merch_long)
        AND amt > 0 AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180),
habits AS (
    SELECT *, count(*) OVER recent AS n, list_median(list(amt) OVER recent) AS usual,
        avg(amt) OVER recent AS mean, stddev_samp(amt) OVER recent AS std,
        min(amt) OVER recent < max(amt) OVER recent AS varies,
        list_median(list(merch_lat) OVER recent) AS home_lat,
        list_median(list(merch_long) OVER recent) AS home_long,
        row_number() OVER (PARTITION BY cc_num, t ORDER BY delivery_id DESC) AS self_and_later_ties
    FROM usable
    WINDOW recent AS (PARTITION BY cc_num ORDER BY t, delivery_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
SELECT trans_num, cc_num,
    count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE INTERVAL 1 HOUR PRECEDING) - self_and_later_ties
        AS card_txn_1h,
    count(*) OVER (PARTITION BY cc_num ORDER BY t RANGE INTERVAL 24 HOUR PRECEDING) - self_and_later_ties
        AS card_txn_24h,
    if(n >= 10, amt / usual, 0) AS card_amt_ratio,
    if(n >= 10 AND varies, abs(amt - mean) / std, 0) AS card_amt_dev,
    coalesce(epoch(t - lag(t) OVER (PARTITION BY cc_num ORDER BY t, delivery_id)) / 3600, 0) AS card_hours_since_last,
    if(n >= 10, 2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - home_lat) / 2) ** 2
        + cos(radians(home_lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - home_long) / 2) ** 2))), 0)
        AS card_dist_from_home_km,
    (row_number() OVER (PARTITION BY cc_num, category ORDER BY t, delivery_id) > 1)::INT AS card_category_seen,
    (card_txn_24h = 0)::INT AS card_is_new
FROM habits
