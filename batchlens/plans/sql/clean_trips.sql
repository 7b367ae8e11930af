-- Kept trips with their pickup day and month label.
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date, strftime(tpep_pickup_datetime, '%Y-%m') AS trip_month
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND trip_distance > 0 AND total_amount >= 0
