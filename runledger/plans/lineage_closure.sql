-- Tables upstream of each task at any depth, with the shortest distance.
WITH RECURSIVE inputs AS (
  SELECT DISTINCT task_key, unnest(input_tables) AS table_name FROM task_defs),
inp AS (SELECT * FROM inputs WHERE table_name IS NOT NULL),
walk(task_key, table_name, depth) AS (
  SELECT task_key, table_name, 1 FROM inp
  UNION
  SELECT w.task_key, i.table_name, w.depth + 1
  FROM walk w JOIN task_defs d ON d.output_table = w.table_name JOIN inp i ON i.task_key = d.task_key
  WHERE w.depth < (SELECT count(*) FROM task_defs) + 1)
SELECT task_key, table_name, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
