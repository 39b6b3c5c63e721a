-- Status and typed values of every CSV line that is not empty or a header.
WITH lines AS (
    SELECT line_id, file_name,
        regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),){23}') AS well_shaped,
        [nullif(CASE WHEN x LIKE '"%' THEN replace(regexp_replace(x, '^"(([^"]|"")*)"', '\1'), '""', '"')
                     ELSE x END, '')
         FOR x IN regexp_extract_all(line || ',', '("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),', 1)] AS f
    FROM csv_lines WHERE line <> '' AND NOT starts_with(line, ',trans_date_trans_time,')),
judged AS (
    SELECT line_id, file_name, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN list_bool_or([NOT (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                AND isfinite(try_cast(x AS DOUBLE)) IS TRUE)
                           FOR x IN [f[6], f[14], f[15], f[21], f[22]] IF x IS NOT NULL])
          OR list_bool_or([NOT regexp_full_match(x, '[+-]?\d+') OR try_cast(x AS BIGINT) IS NULL
                           FOR x IN [f[3], f[16], f[20]] IF x IS NOT NULL])
          OR list_bool_or([NOT regexp_full_match(x, '[+-]?\d+') OR try_cast(x AS INT) IS NULL
                           FOR x IN [f[13], f[23]] IF x IS NOT NULL]) THEN 'bad_number'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN f END AS v
    FROM lines)
SELECT line_id, file_name, status, v[2] AS trans_date_trans_time, v[3]::BIGINT AS cc_num, v[4] AS merchant,
    v[5] AS category, v[6]::DOUBLE AS amt, v[7] AS "first", v[8] AS "last", v[9] AS gender, v[10] AS street,
    v[11] AS city, v[12] AS state, v[13]::INT AS zip, v[14]::DOUBLE AS lat, v[15]::DOUBLE AS long,
    v[16]::BIGINT AS city_pop, v[17] AS job, v[18] AS dob, v[19] AS trans_num, v[20]::BIGINT AS unix_time,
    v[21]::DOUBLE AS merch_lat, v[22]::DOUBLE AS merch_long, v[23]::INT AS is_fraud
FROM judged
