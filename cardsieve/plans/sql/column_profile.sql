-- Missing and distinct values per raw column.
WITH missing AS (SELECT source, count(*) - count(COLUMNS(* EXCLUDE (source, row_id))) FROM raw_rows GROUP BY source),
different AS (SELECT source, count(DISTINCT COLUMNS(* EXCLUDE (source, row_id))) FROM raw_rows GROUP BY source)
SELECT *, row_number() OVER (PARTITION BY source ORDER BY n_distinct, column_name)::INT AS distinct_rank
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE n_null)
JOIN (UNPIVOT different ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE n_distinct)
    USING (source, column_name)
