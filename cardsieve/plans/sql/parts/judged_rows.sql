-- Every raw row with the first cleaning rule that it breaks.
SELECT *, CASE
    WHEN trans_date_trans_time IS NULL THEN 'bad_dates'
    WHEN row_id > min(row_id) OVER (PARTITION BY
        source, trans_date_trans_time, cc_num, merchant, category, amt, "first", "last", gender, street, city,
        state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud
    ) THEN 'duplicates'
    WHEN amt IS NULL THEN 'null_amount'
    WHEN amt <= 0 OR isinf(amt) THEN 'bad_amount'
    WHEN (abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180 AND abs(merch_long) <= 180) IS NOT TRUE
        THEN 'bad_coordinates'
    WHEN (cc_num IS NOT NULL AND is_fraud IN (0, 1)) IS NOT TRUE THEN 'bad_card_or_label'
    ELSE 'kept' END AS verdict
FROM typed_rows
