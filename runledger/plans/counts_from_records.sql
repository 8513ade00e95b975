-- Exact row count of every table of the folder.
SELECT 'benchmark' AS table_name, count(*) AS count FROM benchmark
UNION ALL
SELECT 'conversations' AS table_name, count(*) AS count FROM conversations
UNION ALL
SELECT 'count_requests' AS table_name, count(*) AS count FROM count_requests
UNION ALL
SELECT 'count_snapshots' AS table_name, count(*) AS count FROM count_snapshots
UNION ALL
SELECT 'customer' AS table_name, count(*) AS count FROM customer
UNION ALL
SELECT 'documents' AS table_name, count(*) AS count FROM documents
UNION ALL
SELECT 'embeddings' AS table_name, count(*) AS count FROM embeddings
UNION ALL
SELECT 'events' AS table_name, count(*) AS count FROM events
UNION ALL
SELECT 'labels' AS table_name, count(*) AS count FROM labels
UNION ALL
SELECT 'lineitem' AS table_name, count(*) AS count FROM lineitem
UNION ALL
SELECT 'log_files' AS table_name, count(*) AS count FROM log_files
UNION ALL
SELECT 'log_lines' AS table_name, count(*) AS count FROM log_lines
UNION ALL
SELECT 'nation' AS table_name, count(*) AS count FROM nation
UNION ALL
SELECT 'orders' AS table_name, count(*) AS count FROM orders
UNION ALL
SELECT 'pages' AS table_name, count(*) AS count FROM pages
UNION ALL
SELECT 'part' AS table_name, count(*) AS count FROM part
UNION ALL
SELECT 'readiness_checks' AS table_name, count(*) AS count FROM readiness_checks
UNION ALL
SELECT 'region' AS table_name, count(*) AS count FROM region
UNION ALL
SELECT 'supplier' AS table_name, count(*) AS count FROM supplier
UNION ALL
SELECT 'task_defs' AS table_name, count(*) AS count FROM task_defs
UNION ALL
SELECT 'task_runs' AS table_name, count(*) AS count FROM task_runs
