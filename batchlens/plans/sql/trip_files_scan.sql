-- Every delivered trip row.
SELECT * FROM trip_records
