-- First audit at which each unconditional check was met, and whether the latest one meets it.
WITH c AS (SELECT table_name, insert_ts, max(count) AS count FROM count_snapshots GROUP BY 1, 2)
SELECT k.check_name,
       min(c.insert_ts) FILTER (WHERE c.count >= k.min_rows) AS first_ready_at,
       coalesce(arg_max(c.count >= k.min_rows, c.insert_ts), false) AS ready_now
FROM readiness_checks k LEFT JOIN c ON c.table_name = k.table_name
WHERE k.condition IS NULL OR trim(k.condition, ' ') = ''
GROUP BY k.check_name
