-- The failing fields of every record.
WITH checked AS (
    SELECT request_id, record_no, if(record_no = -1, 'body', concat_ws(',',
        if(trans_date_trans_time <= received_at, NULL, 'trans_date_trans_time'),
        if(amt > 0 AND amt <= 100000, NULL, 'amt'),
        if(cc_num IS NOT NULL, NULL, 'cc_num'),
        if(length(merchant) BETWEEN 1 AND 200, NULL, 'merchant'),
        if(length(category) BETWEEN 1 AND 64, NULL, 'category'),
        if(gender IN ('F', 'M'), NULL, 'gender'),
        if(length(state) = 2, NULL, 'state'),
        if(abs(lat) <= 90, NULL, 'lat'),
        if(abs(long) <= 180, NULL, 'long'),
        if(city_pop BETWEEN 0 AND 10000000, NULL, 'city_pop'),
        if(dob <= received_at::DATE, NULL, 'dob'),
        if(abs(merch_lat) <= 90, NULL, 'merch_lat'),
        if(abs(merch_long) <= 180, NULL, 'merch_long'))) AS errors
    FROM parse_requests JOIN api_requests USING (request_id))
SELECT request_id, record_no, errors = '' AS valid, errors FROM checked
