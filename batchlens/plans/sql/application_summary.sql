-- One line per application with a start event.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
all_lines AS (
  SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
         CASE WHEN json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL
              THEN string_split(line->>'$.Event', '.')[-1] END AS event,
         line
  FROM raw),
a AS (
  SELECT app_id,
    count(*) FILTER (WHERE event = 'SparkListenerApplicationStart') AS starts,
    arg_min(line->>'$."App Name"', (line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
    min((line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
    max((line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms,
    count(*) FILTER (WHERE event = 'SparkListenerJobStart') AS jobs,
    count(DISTINCT (line->>'$.executionId')::BIGINT) FILTER (WHERE event = 'SparkListenerSQLExecutionStart') AS sql_executions,
    count(*) FILTER (WHERE event = 'SparkListenerStageCompleted') AS stage_attempts,
    count(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS tasks,
    count(*) FILTER (WHERE event = 'SparkListenerTaskEnd' AND (line->>'$."Task Info"."Failed"')::BOOLEAN) AS failed_tasks,
    coalesce(sum((line->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')::BIGINT) FILTER (WHERE event = 'SparkListenerTaskEnd'), 0)::BIGINT AS shuffle_write_bytes,
    coalesce(sum((line->>'$."Task Metrics"."Disk Bytes Spilled"')::BIGINT) FILTER (WHERE event = 'SparkListenerTaskEnd'), 0)::BIGINT AS disk_spill_bytes,
    count(*) FILTER (WHERE event IS NULL) AS malformed_lines
  FROM all_lines GROUP BY 1)
SELECT app_id, app_name, start_ms, end_ms, end_ms - start_ms AS duration_ms, end_ms IS NOT NULL AS complete, jobs,
       sql_executions, stage_attempts, tasks, failed_tasks, shuffle_write_bytes, disk_spill_bytes, malformed_lines
FROM a WHERE starts > 0
