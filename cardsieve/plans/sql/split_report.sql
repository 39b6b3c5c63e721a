-- Size, period and matrix density of each split.
WITH counted AS (
    SELECT source, row_id, count(*) FILTER (entry <> 0) AS non_zero
    FROM build_dataset UNPIVOT (entry FOR feature IN (COLUMNS(* EXCLUDE (source, row_id, split, is_fraud))))
    GROUP BY source, row_id)
SELECT split, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
    min(trans_date_trans_time) AS starts, max(trans_date_trans_time) AS ends,
    (SELECT 16 + count(*) FROM train_levels)::INT AS n_features,
    avg(non_zero) / (SELECT 16 + count(*) FROM train_levels) AS density
FROM split_rows JOIN counted USING (source, row_id) GROUP BY split
