-- Standardised features, frequencies and one-hot slots, fitted on the train split.
WITH scaled AS (
    SELECT source, row_id, split, is_fraud, coalesce(
        (COLUMNS(* EXCLUDE (source, row_id, split, is_fraud))
            - avg(COLUMNS(* EXCLUDE (source, row_id, split, is_fraud))) FILTER (split = 'train') OVER ())
        / coalesce(nullif(
            stddev_pop(COLUMNS(* EXCLUDE (source, row_id, split, is_fraud))) FILTER (split = 'train') OVER (), 0), 1), 0)
    FROM (SELECT r.*, split, is_fraud FROM row_features r JOIN split_rows USING (source, row_id))),
looked_up AS (
    SELECT source, row_id, column_name, (16 + place)::INT AS slot,
        coalesce(n, (SELECT max(n) FROM train_levels t WHERE t.column_name = c.column_name))
            / (SELECT count(*) FROM split_rows WHERE split = 'train') AS freq
    FROM level_cells c LEFT JOIN train_levels USING (column_name, level))
SELECT s.*, category_freq, gender_freq, state_freq, merchant_freq,
    category_slot, gender_slot, state_slot, merchant_slot
FROM scaled s JOIN (
    PIVOT looked_up ON column_name IN ('category', 'gender', 'state', 'merchant')
    USING min(freq) AS freq, min(slot) AS slot
) USING (source, row_id)
