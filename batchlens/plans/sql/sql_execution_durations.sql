-- Per SQL execution: description, start, end, wall time and adaptive updates.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT log_path, line_no, regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
         CAST(regexp_extract(log_path, 'events_([0-9]+)_', 1) AS INTEGER) AS roll_index,
         string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
x AS (SELECT app_id, event, (line->>'$.executionId')::BIGINT AS execution_id, line->>'$.description' AS description,
             (line->>'$.time')::BIGINT AS t
      FROM ev WHERE event IN ('SparkListenerSQLExecutionStart', 'SparkListenerSQLExecutionEnd', 'SparkListenerSQLAdaptiveExecutionUpdate')),
a AS (SELECT app_id, execution_id,
             count(*) FILTER (WHERE event = 'SparkListenerSQLExecutionStart') AS starts,
             min(description) FILTER (WHERE event = 'SparkListenerSQLExecutionStart') AS description,
             min(t) FILTER (WHERE event = 'SparkListenerSQLExecutionStart') AS start_ms,
             max(t) FILTER (WHERE event = 'SparkListenerSQLExecutionEnd') AS end_ms,
             count(*) FILTER (WHERE event = 'SparkListenerSQLAdaptiveExecutionUpdate')::INTEGER AS adaptive_updates
      FROM x GROUP BY 1, 2)
SELECT app_id, execution_id, description, start_ms, end_ms, end_ms - start_ms AS duration_ms, adaptive_updates
FROM a WHERE starts > 0
