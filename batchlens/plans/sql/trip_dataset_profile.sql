-- Trip and zone row counts and the pickup time range.
SELECT (SELECT count(*) FROM trip_records) AS trip_rows, (SELECT count(*) FROM zone_lookup) AS zone_rows,
       (SELECT min(tpep_pickup_datetime) FROM trip_records) AS min_pickup,
       (SELECT max(tpep_pickup_datetime) FROM trip_records) AS max_pickup
