-- Readiness of unconditional checks from the latest recorded counts.
WITH l AS (
  SELECT table_name, max(count) AS recorded_count, insert_ts AS recorded_at
  FROM count_snapshots s
  WHERE insert_ts = (SELECT max(insert_ts) FROM count_snapshots t WHERE t.table_name = s.table_name)
  GROUP BY table_name, insert_ts)
SELECT c.check_name, c.table_name, l.recorded_count, l.recorded_at,
       coalesce(l.recorded_count >= c.min_rows, false) AS ready
FROM readiness_checks c LEFT JOIN l ON l.table_name = c.table_name
WHERE c.condition IS NULL OR trim(c.condition, ' ') = ''
