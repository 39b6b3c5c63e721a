-- Clean rows with their split.
SELECT c.*, s.split FROM clean_transactions c JOIN chronological_split s USING (source, row_id)
