-- Stages with more than one attempt or a failed attempt, with the first failure reason.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT log_path, line_no, regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
         CAST(regexp_extract(log_path, 'events_([0-9]+)_', 1) AS INTEGER) AS roll_index,
         string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
s AS (SELECT app_id, (line->>'$."Stage Info"."Stage ID"')::INTEGER AS stage_id,
             (line->>'$."Stage Info"."Stage Attempt ID"')::INTEGER AS attempt,
             line->>'$."Stage Info"."Failure Reason"' AS reason,
             (line->>'$."Stage Info"."Number of Tasks"')::INTEGER AS num_tasks
      FROM ev WHERE event = 'SparkListenerStageCompleted')
SELECT app_id, stage_id, count(DISTINCT attempt)::INTEGER AS attempts,
       count(DISTINCT attempt) FILTER (WHERE reason IS NOT NULL)::INTEGER AS failed_attempts,
       arg_min(reason, attempt) FILTER (WHERE reason IS NOT NULL) AS first_failure_reason,
       arg_max(num_tasks, attempt) AS last_attempt_tasks
FROM s GROUP BY 1, 2
HAVING count(DISTINCT attempt) >= 2 OR count(*) FILTER (WHERE reason IS NOT NULL) > 0
