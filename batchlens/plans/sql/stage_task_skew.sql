-- Per stage attempt with two or more task ends: median and longest task, ratio, slowest task.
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
slow AS (SELECT app_id, stage_id, stage_attempt, task_id, host,
                row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt ORDER BY duration_ms DESC, task_id ASC) AS rn
         FROM tasks),
agg AS (SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, quantile_disc(duration_ms, 0.5) AS median_task_ms,
               max(duration_ms) AS max_task_ms FROM tasks GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT a.app_id, a.stage_id, a.stage_attempt, a.tasks, a.median_task_ms, a.max_task_ms,
       CASE WHEN a.median_task_ms = 0 THEN NULL ELSE a.max_task_ms / a.median_task_ms END AS skew_ratio,
       s.task_id AS slowest_task_id, s.host AS slowest_host
FROM agg a JOIN slow s ON a.app_id = s.app_id AND a.stage_id = s.stage_id AND a.stage_attempt = s.stage_attempt AND s.rn = 1
