-- One count per name and UTC day: the largest count at the day's last audit.
WITH d AS (SELECT *, CAST(timezone('UTC', insert_ts) AS DATE) AS day FROM count_snapshots)
SELECT table_name, day,
       max(count) FILTER (WHERE insert_ts = last_ts) AS count,
       count(DISTINCT insert_ts) AS audits
FROM (SELECT *, max(insert_ts) OVER (PARTITION BY table_name, day) AS last_ts FROM d)
GROUP BY table_name, day
