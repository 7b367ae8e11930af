-- Row count after redistribution into exactly 8 partitions.
SELECT count(*) AS rows, CAST(8 AS INTEGER) AS partitions FROM trip_records
