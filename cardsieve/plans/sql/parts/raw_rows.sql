-- Both raw files, with NaN as null. Parquet statistics ignore NaN, and DuckDB would fold isnan() on them.
SELECT * REPLACE (
    if(amt::VARCHAR LIKE '%nan', NULL, amt) AS amt,
    if(lat::VARCHAR LIKE '%nan', NULL, lat) AS lat,
    if(long::VARCHAR LIKE '%nan', NULL, long) AS long,
    if(merch_lat::VARCHAR LIKE '%nan', NULL, merch_lat) AS merch_lat,
    if(merch_long::VARCHAR LIKE '%nan', NULL, merch_long) AS merch_long)
FROM (SELECT 'txn_train' AS source, * FROM txn_train UNION ALL SELECT 'txn_test', * FROM txn_test)
