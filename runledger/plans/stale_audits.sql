-- Names whose latest audit is more than 7 days older than the newest audit in the history.
WITH n AS (SELECT max(insert_ts) AS as_of FROM count_snapshots),
l AS (SELECT table_name, max(insert_ts) AS last_insert_ts FROM count_snapshots GROUP BY 1)
SELECT l.table_name, l.last_insert_ts,
       CAST(floor((epoch_us(n.as_of) - epoch_us(l.last_insert_ts)) / 86400000000) AS INTEGER) AS age_days
FROM l, n
WHERE epoch_us(n.as_of) - epoch_us(l.last_insert_ts) > 7 * 86400000000
