-- The first three tenths of each raw file in time.
SELECT source, row_id, r.trans_date_trans_time, r.cc_num, r.trans_num, r.is_fraud
FROM raw_rows r JOIN typed_rows t USING (source, row_id)
QUALIFY row_number() OVER (PARTITION BY source ORDER BY t.trans_date_trans_time NULLS LAST, row_id)
    <= round_even(3 * count(*) OVER (PARTITION BY source) / 10, 0)
