-- Per application and job of a job-start event: submission, completion, wall time, result, stages, SQL execution.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
j AS (
  SELECT app_id, (line->>'$."Job ID"')::INTEGER AS job_id, event,
         (line->>'$."Submission Time"')::BIGINT AS submitted, (line->>'$."Completion Time"')::BIGINT AS completed,
         line->>'$."Job Result"."Result"' AS result, json_array_length(line, '$."Stage IDs"') AS stages,
         TRY_CAST(line->>'$.Properties."spark.sql.execution.id"' AS BIGINT) AS execution_id
  FROM ev WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd')),
a AS (
  SELECT app_id, job_id,
         count(*) FILTER (WHERE event = 'SparkListenerJobStart') AS starts,
         min(submitted) FILTER (WHERE event = 'SparkListenerJobStart') AS submission_ms,
         max(completed) FILTER (WHERE event = 'SparkListenerJobEnd') AS completion_ms,
         arg_max(result, completed) FILTER (WHERE event = 'SparkListenerJobEnd') AS result,
         max(stages) FILTER (WHERE event = 'SparkListenerJobStart')::INTEGER AS stages,
         max(execution_id) FILTER (WHERE event = 'SparkListenerJobStart') AS execution_id
  FROM j GROUP BY 1, 2)
SELECT app_id, job_id, submission_ms, completion_ms, completion_ms - submission_ms AS duration_ms, result, stages, execution_id
FROM a WHERE starts > 0
