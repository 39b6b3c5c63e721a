-- The twelve row features of every clean row.
SELECT source, row_id, amt, ln(1 + amt) AS amt_log, (amt = floor(amt))::INT AS amt_is_round,
    (trans_date_trans_time::DATE - dob) / 365.25 AS age,
    2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2))) AS distance_km,
    CASE WHEN city_pop >= 0 THEN ln(1 + city_pop) END AS city_pop_log,
    hour(trans_date_trans_time)::INT AS hour, day(trans_date_trans_time)::INT AS day,
    month(trans_date_trans_time)::INT AS month, (isodow(trans_date_trans_time) - 1)::INT AS dayofweek,
    (isodow(trans_date_trans_time) >= 6)::INT AS is_weekend,
    (hour(trans_date_trans_time) NOT BETWEEN 4 AND 21)::INT AS is_night
FROM clean_transactions
