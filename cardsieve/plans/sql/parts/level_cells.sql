-- One row per clean row and text column.
SELECT source, row_id, split, is_fraud,
    unnest(['category', 'gender', 'state', 'merchant']) AS column_name,
    unnest([category, gender, state, merchant]) AS level
FROM split_rows
