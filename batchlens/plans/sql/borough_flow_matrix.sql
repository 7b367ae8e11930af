-- Cleaned trips and revenue per pickup and dropoff borough.
WITH c AS (SELECT * FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND trip_distance > 0 AND total_amount >= 0)
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trip_count,
       sum(c.total_amount) AS total_revenue, avg(c.trip_distance) AS avg_trip_distance
FROM c LEFT JOIN zone_lookup p ON c.PULocationID = p.LocationID
       LEFT JOIN zone_lookup d ON c.DOLocationID = d.LocationID
GROUP BY 1, 2
