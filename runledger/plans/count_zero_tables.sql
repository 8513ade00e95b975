-- Names whose latest count is zero, with when the trailing zeros began and the last non-zero audit.
WITH c AS (SELECT table_name, insert_ts, max(count) AS count FROM count_snapshots GROUP BY 1, 2),
n AS (SELECT table_name, max(insert_ts) AS latest_insert_ts,
             arg_max(count, insert_ts) AS latest_count,
             max(insert_ts) FILTER (WHERE count > 0) AS last_nonzero_ts
      FROM c GROUP BY 1)
SELECT n.table_name, n.latest_insert_ts,
       (SELECT min(insert_ts) FROM c WHERE c.table_name = n.table_name
          AND (n.last_nonzero_ts IS NULL OR c.insert_ts > n.last_nonzero_ts)) AS zero_since,
       n.last_nonzero_ts
FROM n WHERE latest_count = 0
