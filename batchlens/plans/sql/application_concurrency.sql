-- Per complete application: most tasks at once and time without any, over every moment at which something changes.
WITH raw AS (SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM spark_event_log),
ev AS (
  SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, string_split(line->>'$.Event', '.')[-1] AS event, line
  FROM raw WHERE json_type(line) = 'OBJECT'),
app AS (
  SELECT app_id,
    arg_min(line->>'$."App Name"', (line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
    min((line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS a,
    max((line->>'$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS z
  FROM ev GROUP BY 1 HAVING a IS NOT NULL AND z IS NOT NULL),
task AS (
  SELECT app_id, (line->>'$."Task Info"."Launch Time"')::BIGINT AS l, (line->>'$."Task Info"."Finish Time"')::BIGINT AS f
  FROM ev WHERE event = 'SparkListenerTaskEnd'),
runs AS (SELECT * FROM task WHERE f > l),
moment AS (
  SELECT app_id, l AS t FROM runs UNION SELECT app_id, f FROM runs UNION SELECT app_id, a FROM app UNION SELECT app_id, z FROM app),
busy AS (
  SELECT m.app_id, m.t, count(r.l) AS n FROM moment m LEFT JOIN runs r ON r.app_id = m.app_id AND r.l <= m.t AND m.t < r.f GROUP BY 1, 2),
piece AS (SELECT *, lead(t) OVER (PARTITION BY app_id ORDER BY t) AS u FROM busy),
idle AS (
  SELECT p.app_id, t, u, sum(CASE WHEN n > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY p.app_id ORDER BY t) AS stretch, n
  FROM piece p JOIN app USING (app_id) WHERE t >= a AND u <= z),
longest AS (
  SELECT app_id, sum(len) AS idle_ms, max(len) AS longest_idle_ms
  FROM (SELECT app_id, stretch, sum(u - t) AS len FROM idle WHERE n = 0 GROUP BY 1, 2) GROUP BY 1)
SELECT app_id, app_name, z - a AS duration_ms, (SELECT max(n) FROM busy b WHERE b.app_id = app.app_id) AS peak_tasks,
       coalesce(idle_ms, 0)::BIGINT AS idle_ms, coalesce(longest_idle_ms, 0)::BIGINT AS longest_idle_ms
FROM app LEFT JOIN longest USING (app_id)
