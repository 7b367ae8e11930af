-- Raw trips and revenue per pickup day and pickup zone id.
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, PULocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trip_records GROUP BY 1, 2
