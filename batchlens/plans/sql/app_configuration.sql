-- Per application: plan- and resource-shaping Spark properties of its latest environment update.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
         CAST(regexp_extract(log_path, 'events_([0-9]+)_', 1) AS INTEGER) AS roll_index, line_no,
         string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
env AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY roll_index DESC, line_no DESC) AS rn
  FROM ev WHERE event = 'SparkListenerEnvironmentUpdate')
SELECT app_id,
       line->>'$."Spark Properties"."spark.app.name"' AS app_name,
       line->>'$."Spark Properties"."spark.master"' AS master,
       line->>'$."Spark Properties"."spark.sql.adaptive.enabled"' AS adaptive_enabled,
       TRY_CAST(line->>'$."Spark Properties"."spark.sql.shuffle.partitions"' AS INTEGER) AS shuffle_partitions,
       line->>'$."Spark Properties"."spark.sql.autoBroadcastJoinThreshold"' AS broadcast_threshold,
       line->>'$."Spark Properties"."spark.executor.memory"' AS executor_memory,
       line->>'$."Spark Properties"."spark.driver.memory"' AS driver_memory,
       line->>'$."Spark Properties"."spark.sql.session.timeZone"' AS session_time_zone
FROM env WHERE rn = 1
