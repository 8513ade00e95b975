-- Runs with missing line numbers.
WITH d AS (SELECT DISTINCT run_id, line_no FROM log_lines),
g AS (SELECT run_id, count(*) AS present, max(line_no) AS max_line_no, min(line_no) AS mn,
             min(line_no + 1) FILTER (WHERE nxt IS NOT NULL AND nxt > line_no + 1) AS gap
      FROM (SELECT *, lead(line_no) OVER (PARTITION BY run_id ORDER BY line_no) AS nxt FROM d) GROUP BY 1)
SELECT run_id, present, max_line_no, max_line_no + 1 - present AS missing,
       CASE WHEN mn > 0 THEN 0 ELSE gap END AS first_missing
FROM g WHERE max_line_no + 1 - present > 0
