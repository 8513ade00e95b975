-- Tasks with an upstream table that is empty or was never counted.
WITH RECURSIVE inputs AS (
  SELECT DISTINCT task_key, unnest(input_tables) AS table_name FROM task_defs),
inp AS (SELECT * FROM inputs WHERE table_name IS NOT NULL),
walk(task_key, table_name, depth) AS (
  SELECT task_key, table_name, 1 FROM inp
  UNION
  SELECT w.task_key, i.table_name, w.depth + 1
  FROM walk w JOIN task_defs d ON d.output_table = w.table_name JOIN inp i ON i.task_key = d.task_key
  WHERE w.depth < (SELECT count(*) FROM task_defs) + 1),
up AS (SELECT task_key, table_name, min(depth) AS depth FROM walk GROUP BY 1, 2),
l AS (SELECT table_name, max(count) AS count FROM count_snapshots s
      WHERE insert_ts = (SELECT max(insert_ts) FROM count_snapshots t WHERE t.table_name = s.table_name) GROUP BY 1),
u AS (SELECT up.* FROM up LEFT JOIN l USING (table_name) WHERE l.count IS NULL OR l.count = 0)
SELECT task_key, count(*) AS unready, CAST(min(depth) AS INTEGER) AS nearest_depth,
       arg_min(table_name, (depth, table_name)) AS first_unready
FROM u GROUP BY 1
