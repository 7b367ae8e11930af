-- Per SQL execution with adaptive updates: join operators of the start plan and of the last update.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT log_path, line_no, regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
         CAST(regexp_extract(log_path, 'events_([0-9]+)_', 1) AS INTEGER) AS roll_index,
         string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT' AND line->>'$.Event' IS NOT NULL),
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
starts AS (SELECT app_id, execution_id, join_types,
                  row_number() OVER (PARTITION BY app_id, execution_id ORDER BY roll_index DESC, line_no DESC) AS rn
           FROM summ WHERE event = 'SparkListenerSQLExecutionStart'),
updates AS (SELECT app_id, execution_id, join_types,
                   row_number() OVER (PARTITION BY app_id, execution_id ORDER BY roll_index DESC, line_no DESC) AS rn,
                   count(*) OVER (PARTITION BY app_id, execution_id) AS n
            FROM summ WHERE event = 'SparkListenerSQLAdaptiveExecutionUpdate')
SELECT u.app_id, u.execution_id, u.n::INTEGER AS updates, s.join_types AS initial_join_types, u.join_types AS final_join_types,
       NOT coalesce(s.join_types = u.join_types, false) AS changed
FROM updates u LEFT JOIN (SELECT * FROM starts WHERE rn = 1) s USING (app_id, execution_id)
WHERE u.rn = 1
