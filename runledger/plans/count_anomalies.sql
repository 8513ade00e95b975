-- Snapshots that fell to zero, dropped or spiked by more than a factor of 3.
WITH c AS (SELECT table_name, insert_ts, max(count) AS count FROM count_snapshots GROUP BY 1, 2),
p AS (SELECT *, lag(count) OVER (PARTITION BY table_name ORDER BY insert_ts) AS prev_count FROM c),
k AS (SELECT table_name, insert_ts, count, prev_count,
        CASE WHEN count = 0 AND prev_count > 0 THEN 'to_zero'
             WHEN count > 0 AND count * 3 < prev_count THEN 'drop'
             WHEN prev_count > 0 AND count > prev_count * 3 THEN 'spike' END AS kind
      FROM p WHERE prev_count IS NOT NULL)
SELECT * FROM k WHERE kind IS NOT NULL
