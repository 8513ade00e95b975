-- One row per run and line number with its copies and whether they disagree.
SELECT run_id, line_no, arg_min(raw, (received_at, raw)) AS raw,
       arg_min(emitted_at, (received_at, raw)) AS emitted_at, min(received_at) AS received_at,
       count(*) AS copies, min(raw) <> max(raw) AS conflicting
FROM log_lines GROUP BY 1, 2
