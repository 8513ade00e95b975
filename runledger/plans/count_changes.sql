-- Change in count from each snapshot of a name to the next.
WITH c AS (SELECT table_name, insert_ts, max(count) AS count FROM count_snapshots GROUP BY 1, 2)
SELECT table_name, insert_ts, count,
       lag(insert_ts) OVER w AS prev_insert_ts,
       lag(count) OVER w AS prev_count,
       count - lag(count) OVER w AS delta
FROM c WINDOW w AS (PARTITION BY table_name ORDER BY insert_ts)
