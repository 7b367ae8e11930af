-- Cleaned trips per pickup zone id absent from the zone lookup.
SELECT PULocationID, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trip_records t
WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND trip_distance > 0 AND total_amount >= 0 AND NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = t.PULocationID)
GROUP BY 1
