-- De-duplicated lines stored more than an hour after they were written.
WITH first AS (
  SELECT run_id, line_no, arg_min(raw, (received_at, raw)) AS raw,
         arg_min(emitted_at, (received_at, raw)) AS emitted_at, min(received_at) AS received_at
  FROM log_lines GROUP BY 1, 2)
SELECT run_id, line_no, emitted_at, received_at, (epoch_us(received_at) - epoch_us(emitted_at)) / 1e6 AS delay_s
FROM first WHERE (epoch_us(received_at) - epoch_us(emitted_at)) / 1e6 > 3600
