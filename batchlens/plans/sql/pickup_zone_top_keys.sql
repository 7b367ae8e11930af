-- The 30 pickup zones with the most raw trips, NULL excluded.
SELECT PULocationID, count(*) AS count FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY 1
ORDER BY count DESC, PULocationID ASC LIMIT 30
