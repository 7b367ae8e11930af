-- Raw trips and revenue per pickup borough through a left lookup.
SELECT z.Borough, count(*) AS trip_count, sum(t.total_amount) AS total_revenue
FROM trip_records t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
GROUP BY 1
