-- Exact row count of log_lines, labelled with its name.
SELECT 'log_lines' AS table_name, count(*) AS count FROM log_lines
