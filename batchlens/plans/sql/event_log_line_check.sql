-- Per log file: rows, distinct lines, repeats, malformed lines, first and last event.
WITH safe AS (SELECT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
per_line AS (
  SELECT log_path, line_no, count(*) AS copies,
         coalesce(bool_or(json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL), false) AS valid,
         max(line->>'$.Event') AS event
  FROM safe GROUP BY 1, 2)
SELECT log_path, regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
       CAST(regexp_extract(log_path, 'events_([0-9]+)_', 1) AS INTEGER) AS roll_index,
       sum(copies)::BIGINT AS rows, count(*) AS lines, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE NOT valid) AS malformed_lines,
       arg_min(event, line_no) FILTER (WHERE valid) AS first_event, arg_max(event, line_no) FILTER (WHERE valid) AS last_event
FROM per_line GROUP BY 1
