-- Per application and executor: host, cores, tasks, busy time and busy share of its core time until the application end.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
ex AS (
  SELECT app_id, line->>'$."Executor ID"' AS executor_id, min((line->>'$.Timestamp')::BIGINT) AS added_ms,
         arg_min(line->>'$."Executor Info"."Host"', (line->>'$.Timestamp')::BIGINT) AS host,
         arg_min((line->>'$."Executor Info"."Total Cores"')::INTEGER, (line->>'$.Timestamp')::BIGINT) AS cores
  FROM ev WHERE event = 'SparkListenerExecutorAdded' GROUP BY 1, 2),
t AS (
  SELECT app_id, line->>'$."Task Info"."Executor ID"' AS executor_id, count(*) AS tasks,
         sum((line->>'$."Task Info"."Finish Time"')::BIGINT - (line->>'$."Task Info"."Launch Time"')::BIGINT) AS busy
  FROM ev WHERE event = 'SparkListenerTaskEnd' GROUP BY 1, 2),
e AS (SELECT app_id, max((line->>'$.Timestamp')::BIGINT) AS end_ms FROM ev WHERE event = 'SparkListenerApplicationEnd' GROUP BY 1)
SELECT ex.app_id, ex.executor_id, ex.host, ex.cores, ex.added_ms, coalesce(t.tasks, 0) AS tasks,
       coalesce(t.busy, 0)::BIGINT AS busy_ms,
       CASE WHEN (e.end_ms - ex.added_ms) * ex.cores > 0 THEN coalesce(t.busy, 0) / ((e.end_ms - ex.added_ms) * ex.cores) END AS busy_share
FROM ex LEFT JOIN t ON t.app_id = ex.app_id AND t.executor_id = ex.executor_id
        LEFT JOIN e ON e.app_id = ex.app_id
