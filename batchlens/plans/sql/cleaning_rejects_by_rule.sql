-- Rows failing each rule, independently and by first failure.
WITH f AS (
  SELECT tpep_pickup_datetime IS NULL AS r1, PULocationID IS NULL AS r2,
         NOT coalesce(trip_distance > 0, false) AS r3, NOT coalesce(total_amount >= 0, false) AS r4
  FROM trip_records)
SELECT 'null_pickup_time' AS rule, count(*) FILTER (WHERE r1) AS failing_rows, count(*) FILTER (WHERE r1) AS first_failure_rows FROM f
UNION ALL SELECT 'null_pickup_zone', count(*) FILTER (WHERE r2), count(*) FILTER (WHERE r2 AND NOT r1) FROM f
UNION ALL SELECT 'bad_distance', count(*) FILTER (WHERE r3), count(*) FILTER (WHERE r3 AND NOT r1 AND NOT r2) FROM f
UNION ALL SELECT 'bad_total', count(*) FILTER (WHERE r4), count(*) FILTER (WHERE r4 AND NOT r1 AND NOT r2 AND NOT r3) FROM f
