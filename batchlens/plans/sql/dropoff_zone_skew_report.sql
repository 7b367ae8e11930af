-- Key-size statistics of DOLocationID over raw trips, NULL keys excluded.
WITH c AS (SELECT DOLocationID, count(*) AS n FROM trip_records WHERE DOLocationID IS NOT NULL GROUP BY 1)
SELECT max(n) AS max_key_rows, avg(n) AS avg_key_rows, quantile_disc(n, 0.5) AS median_key_rows,
       round(max(n) / avg(n), 2) AS max_to_avg_ratio
FROM c
