-- The 25 most frequent pickup zone ids, NULL counted as a zone.
SELECT PULocationID, count(*) AS trip_count FROM trip_records GROUP BY 1
ORDER BY trip_count DESC, PULocationID ASC NULLS LAST LIMIT 25
