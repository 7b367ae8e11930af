-- Rejected trips tagged with the first cleaning rule they break.
SELECT * FROM (
  SELECT *,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup_time'
         WHEN PULocationID IS NULL THEN 'null_pickup_zone'
         WHEN NOT coalesce(trip_distance > 0, false) THEN 'bad_distance'
         WHEN NOT coalesce(total_amount >= 0, false) THEN 'bad_total' END AS reject_reason
  FROM trip_records)
WHERE reject_reason IS NOT NULL
