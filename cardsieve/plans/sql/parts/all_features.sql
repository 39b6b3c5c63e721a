-- The twenty features of every clean row.
SELECT c.category, c.is_fraud, c.trans_date_trans_time, r.*,
    v.* EXCLUDE (source, row_id, card_first_seen), h.* EXCLUDE (source, row_id, cc_num)
FROM clean_transactions c
JOIN row_features r USING (source, row_id)
JOIN card_velocity v USING (source, row_id)
JOIN card_habits h USING (source, row_id)
