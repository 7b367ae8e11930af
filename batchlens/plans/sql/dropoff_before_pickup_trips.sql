-- Per pickup month: trips whose dropoff precedes their pickup, with the largest gap in seconds.
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS trip_month, count(*) AS trips,
       max(date_sub('second', tpep_dropoff_datetime, tpep_pickup_datetime))::BIGINT AS max_gap_seconds
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime
GROUP BY 1
