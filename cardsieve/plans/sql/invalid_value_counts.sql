-- Repeats and impossible values per raw file.
SELECT source, count(*) AS n_rows,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM raw_rows) d WHERE d.source = r.source)
        AS n_duplicates,
    count(*) FILTER (amt <= 0) AS n_bad_amount,
    count(*) FILTER (lat IS NULL OR abs(lat) > 90) AS n_bad_lat,
    count(*) FILTER (long IS NULL OR abs(long) > 180) AS n_bad_long
FROM raw_rows r GROUP BY source
