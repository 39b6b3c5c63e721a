-- Raw rows with their dates read.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND trans_date_trans_time >= '0001'
         THEN try_cast(trans_date_trans_time AS TIMESTAMP) END AS trans_date_trans_time,
    CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001' THEN try_cast(dob AS DATE) END AS dob)
FROM raw_rows
