-- Per application name over complete applications: lower medians of duration, task time and shuffle write.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT log_path, line_no, regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
         CAST(regexp_extract(log_path, 'events_([0-9]+)_', 1) AS INTEGER) AS roll_index,
         string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
tasks AS (
  SELECT app_id, (line->>'$."Stage ID"')::INTEGER AS stage_id, (line->>'$."Stage Attempt ID"')::INTEGER AS stage_attempt,
    (line->>'$."Task Info"."Task ID"')::BIGINT AS task_id, (line->>'$."Task Info"."Index"')::INTEGER AS task_index,
    (line->>'$."Task Info"."Attempt"')::INTEGER AS task_attempt, line->>'$."Task Info"."Executor ID"' AS executor_id,
    line->>'$."Task Info"."Host"' AS host, (line->>'$."Task Info"."Launch Time"')::BIGINT AS launch_ms,
    (line->>'$."Task Info"."Finish Time"')::BIGINT AS finish_ms,
    (line->>'$."Task Info"."Finish Time"')::BIGINT - (line->>'$."Task Info"."Launch Time"')::BIGINT AS duration_ms,
    (line->>'$."Task Info"."Failed"')::BOOLEAN AS failed, line->>'$."Task End Reason"."Reason"' AS reason,
    line->>'$."Task End Reason"."Description"' AS description, json_exists(line, '$."Task Metrics"') AND json_type(line, '$."Task Metrics"') <> 'NULL' AS has_metrics,
    (line->>'$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"')::BIGINT
      + (line->>'$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"')::BIGINT AS shuffle_read_bytes,
    (line->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')::BIGINT AS shuffle_write_bytes,
    (line->>'$."Task Metrics"."Memory Bytes Spilled"')::BIGINT AS memory_spill_bytes,
    (line->>'$."Task Metrics"."Disk Bytes Spilled"')::BIGINT AS disk_spill_bytes,
    (line->>'$."Task Metrics"."Input Metrics"."Bytes Read"')::BIGINT AS input_bytes
  FROM ev WHERE event = 'SparkListenerTaskEnd'),
apps AS (
  SELECT app_id,
         arg_min(line->>'$."App Name"', (line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
         min((line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
         max((line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms
  FROM ev WHERE event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd') GROUP BY 1),
work AS (SELECT app_id, sum(duration_ms) AS task_ms, sum(shuffle_write_bytes) AS w FROM tasks GROUP BY 1),
costs AS (
  SELECT a.app_name, a.end_ms - a.start_ms AS duration_ms, coalesce(w.task_ms, 0)::BIGINT AS task_ms, coalesce(w.w, 0)::BIGINT AS sw
  FROM apps a LEFT JOIN work w USING (app_id) WHERE a.start_ms IS NOT NULL AND a.end_ms IS NOT NULL)
SELECT app_name, count(*) AS apps, quantile_disc(duration_ms, 0.5) AS median_duration_ms,
       quantile_disc(task_ms, 0.5) AS median_task_ms, quantile_disc(sw, 0.5) AS median_shuffle_write_bytes
FROM costs GROUP BY 1
