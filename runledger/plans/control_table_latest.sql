-- Latest recorded count per exact table name: greatest insert_ts, largest count at it.
SELECT table_name, max(count) AS count, insert_ts
FROM count_snapshots s
WHERE insert_ts = (SELECT max(insert_ts) FROM count_snapshots t WHERE t.table_name = s.table_name)
GROUP BY table_name, insert_ts
