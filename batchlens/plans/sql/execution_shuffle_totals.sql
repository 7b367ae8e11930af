-- Per SQL execution: incurred stages, tasks, shuffle and spill beside the planned shuffles.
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
plans AS (
  SELECT app_id, (line->>'$.executionId')::BIGINT AS execution_id, event, roll_index, line_no, log_path,
         regexp_replace(regexp_extract(line->>'$.physicalPlanDescription', '(?s)== Physical Plan ==(.*)', 1), '^\s+', '') AS physical
  FROM ev WHERE event IN ('SparkListenerSQLExecutionStart', 'SparkListenerSQLAdaptiveExecutionUpdate')),
trees AS (
  SELECT *, split_part(CASE WHEN regexp_matches(physical, '== (Final|Current) Plan ==')
                            THEN regexp_extract(physical, '(?s)== (?:Final|Current) Plan ==(.*)', 1) ELSE physical END,
                       '== Initial Plan ==', 1) AS tree
  FROM plans),
ops AS (
  SELECT *, list_transform(string_split(tree, chr(10)), lambda l: regexp_extract(l, '^[\s:|+\-]*(?:\*(?:\([0-9]+\))?\s*)?(\S*)', 1)) AS op
  FROM trees),
summ AS (
  SELECT app_id, execution_id, event, roll_index, line_no, log_path,
         starts_with(physical, 'AdaptiveSparkPlan isFinalPlan=true') AS is_final,
         list_sort(list_distinct(list_filter(op, lambda o: o IN ('BroadcastHashJoin', 'ShuffledHashJoin', 'SortMergeJoin', 'BroadcastNestedLoopJoin', 'CartesianProduct')))) AS join_types,
         len(list_filter(op, lambda o: o IN ('BroadcastHashJoin', 'ShuffledHashJoin', 'SortMergeJoin', 'BroadcastNestedLoopJoin', 'CartesianProduct')))::INTEGER AS join_count,
         len(list_filter(op, lambda o: o = 'Exchange'))::INTEGER AS shuffle_count
  FROM ops),
ranked AS (SELECT *, row_number() OVER (PARTITION BY app_id, execution_id ORDER BY roll_index DESC, line_no DESC) AS rn,
                  count(*) FILTER (WHERE event = 'SparkListenerSQLExecutionStart') OVER (PARTITION BY app_id, execution_id) AS starts
           FROM summ),
audit AS (SELECT app_id, execution_id, shuffle_count FROM ranked WHERE rn = 1 AND starts > 0),
jobs AS (SELECT DISTINCT app_id, (line->>'$.Properties."spark.sql.execution.id"')::BIGINT AS execution_id,
                unnest(CAST(line->'$."Stage IDs"' AS INTEGER[])) AS stage_id
         FROM ev WHERE event = 'SparkListenerJobStart' AND line->>'$.Properties."spark.sql.execution.id"' IS NOT NULL),
per_exec AS (
  SELECT j.app_id, j.execution_id, count(DISTINCT j.stage_id) AS stages, count(t.stage_id) AS tasks,
         sum(t.shuffle_read_bytes) AS r, sum(t.shuffle_write_bytes) AS w, sum(t.disk_spill_bytes) AS d
  FROM (SELECT DISTINCT * FROM jobs) j LEFT JOIN tasks t ON t.app_id = j.app_id AND t.stage_id = j.stage_id
  GROUP BY 1, 2)
SELECT a.app_id, a.execution_id, coalesce(p.stages, 0) AS stages, coalesce(p.tasks, 0) AS tasks,
       coalesce(p.r, 0)::BIGINT AS shuffle_read_bytes, coalesce(p.w, 0)::BIGINT AS shuffle_write_bytes,
       coalesce(p.d, 0)::BIGINT AS disk_spill_bytes, a.shuffle_count AS planned_shuffles
FROM audit a LEFT JOIN per_exec p USING (app_id, execution_id)
