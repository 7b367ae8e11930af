-- Raw trips per pickup month label with earliest and latest pickup.
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS trip_month, count(*) AS trip_count,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM trip_records GROUP BY 1
