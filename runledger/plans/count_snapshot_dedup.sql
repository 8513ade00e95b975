-- Distinct rows of the control-table history.
SELECT DISTINCT table_name, count, insert_ts FROM count_snapshots
