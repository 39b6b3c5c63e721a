-- One typed record per element of each request body.
WITH listed AS (
    SELECT request_id, if(json_valid(body), body, NULL) AS document, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN []
        WHEN endpoint <> 'batch' THEN [document::JSON]
        WHEN json_type(document, '$.transactions') = 'ARRAY' THEN json_extract(document, '$.transactions[*]')
        ELSE [] END AS elements
    FROM api_requests),
records AS (
    SELECT request_id, generate_subscripts(elements, 1) - 1 AS record_no, unnest(elements) AS e FROM listed
    UNION ALL SELECT request_id, -1, NULL FROM listed WHERE len(elements) = 0),
fields AS (
    SELECT request_id, record_no::INT AS record_no, e->>'trans_date_trans_time' AS t, e->>'dob' AS born,
        [if(json_type(x) = 'VARCHAR', x->>'$', NULL)
         FOR x IN json_extract(e, ['merchant', 'category', 'gender', 'state'])] AS texts,
        [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE)), x, NULL)
         FOR x IN json_extract_string(e, ['amt', 'lat', 'long', 'merch_lat', 'merch_long', 'cc_num', 'city_pop'])]
            AS numbers,
        [if(try_cast(x AS DECIMAL(38, 18)) % 1 = 0, try_cast(try_cast(x AS DECIMAL(38, 18)) AS BIGINT), NULL)
         FOR x IN numbers[6:7]] AS wholes
    FROM records)
SELECT request_id, record_no,
    if(regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND t >= '0001',
       try_cast(t AS TIMESTAMP), NULL) AS trans_date_trans_time,
    numbers[1]::DOUBLE AS amt, wholes[1] AS cc_num, texts[1] AS merchant, texts[2] AS category, texts[3] AS gender,
    texts[4] AS state, numbers[2]::DOUBLE AS lat, numbers[3]::DOUBLE AS long, wholes[2] AS city_pop,
    if(regexp_full_match(born, '\d{4}-\d\d-\d\d') AND born >= '0001', try_cast(born AS DATE), NULL) AS dob,
    numbers[4]::DOUBLE AS merch_lat, numbers[5]::DOUBLE AS merch_long
FROM fields
