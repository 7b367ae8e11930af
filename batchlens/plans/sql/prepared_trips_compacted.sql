-- The five-column prepared copy of every raw trip.
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, total_amount FROM trip_records
