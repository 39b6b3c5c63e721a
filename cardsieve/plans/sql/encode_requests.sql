-- Valid records under the scaling and encoding of the train split.
WITH featured AS (
    SELECT request_id, record_no, 'request' AS split,
        amt, ln(1 + amt) AS amt_log, (amt = floor(amt))::INT AS amt_is_round,
        (trans_date_trans_time::DATE - dob) / 365.25 AS age,
        2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2))) AS distance_km,
        CASE WHEN city_pop >= 0 THEN ln(1 + city_pop) END AS city_pop_log,
        hour(trans_date_trans_time)::INT AS hour, day(trans_date_trans_time)::INT AS day,
        month(trans_date_trans_time)::INT AS month, (isodow(trans_date_trans_time) - 1)::INT AS dayofweek,
        (isodow(trans_date_trans_time) >= 6)::INT AS is_weekend,
        (hour(trans_date_trans_time) NOT BETWEEN 4 AND 21)::INT AS is_night
    FROM valid_records
    UNION ALL
    SELECT NULL, NULL, split, r.* EXCLUDE (source, row_id) FROM row_features r JOIN split_rows USING (source, row_id)),
scaled AS (
    SELECT request_id, record_no, coalesce(
        (COLUMNS(* EXCLUDE (request_id, record_no, split))
            - avg(COLUMNS(* EXCLUDE (request_id, record_no, split))) FILTER (split = 'train') OVER ())
        / coalesce(nullif(
            stddev_pop(COLUMNS(* EXCLUDE (request_id, record_no, split))) FILTER (split = 'train') OVER (), 0), 1), 0)
    FROM featured),
looked_up AS (
    SELECT request_id, record_no, column_name, (16 + place)::INT AS slot,
        coalesce(n, (SELECT max(n) FROM train_levels t WHERE t.column_name = c.column_name))
            / (SELECT count(*) FROM split_rows WHERE split = 'train') AS freq
    FROM (SELECT request_id, record_no, unnest(['category', 'gender', 'state', 'merchant']) AS column_name,
              unnest([category, gender, state, merchant]) AS level FROM valid_records) c
    LEFT JOIN train_levels USING (column_name, level))
SELECT s.*, category_freq, gender_freq, state_freq, merchant_freq,
    category_slot, gender_slot, state_slot, merchant_slot
FROM scaled s JOIN (
    PIVOT looked_up ON column_name IN ('category', 'gender', 'state', 'merchant')
    USING min(freq) AS freq, min(slot) AS slot
) USING (request_id, record_no)
