-- The raw rows that break a cleaning rule.
SELECT source, row_id, trans_num, verdict AS failed_rule FROM judged_rows WHERE verdict <> 'kept'
