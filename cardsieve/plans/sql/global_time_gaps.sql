-- One time order over all clean rows.
SELECT source, row_id, row_number() OVER all_rows - 1 AS time_index,
    coalesce(epoch(trans_date_trans_time - lag(trans_date_trans_time) OVER all_rows) / 3600, 0)
        AS hours_since_previous
FROM clean_transactions WINDOW all_rows AS (ORDER BY trans_date_trans_time, source DESC, row_id)
