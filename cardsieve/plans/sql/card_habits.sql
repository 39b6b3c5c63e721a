-- Each row against the previous 50 of its card.
WITH habits AS (
    SELECT *, count(*) OVER recent AS n, list_median(list(amt) OVER recent) AS usual,
        avg(amt) OVER recent AS mean, stddev_samp(amt) OVER recent AS std,
        min(amt) OVER recent < max(amt) OVER recent AS varies,
        list_median(list(merch_lat) OVER recent) AS home_lat,
        list_median(list(merch_long) OVER recent) AS home_long
    FROM clean_transactions
    WINDOW recent AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, source DESC, row_id
                      ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
SELECT source, row_id, cc_num,
    if(n >= 10, amt / usual, 0) AS card_amt_ratio,
    if(n >= 10 AND varies, abs(amt - mean) / std, 0) AS card_amt_dev,
    if(n >= 10, 2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - home_lat) / 2) ** 2
        + cos(radians(home_lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - home_long) / 2) ** 2))), 0)
        AS card_dist_from_home_km
FROM habits
