-- Zone days with far more or fewer trips than in the 28 days before.
WITH daily AS MATERIALIZED (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, Borough, Zone, count(*) AS trip_count
  FROM trip_records LEFT JOIN zone_lookup ON PULocationID = LocationID
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND trip_distance > 0 AND total_amount >= 0
  GROUP BY 1, 2, 3),
dates AS (SELECT DISTINCT trip_date FROM daily),
judged AS (
  SELECT d.trip_date FROM dates d JOIN dates p ON p.trip_date BETWEEN d.trip_date - 28 AND d.trip_date - 1
  GROUP BY 1 HAVING count(*) = 28),
zones AS (
  SELECT DISTINCT j.trip_date, Borough, Zone FROM judged j JOIN daily d ON d.trip_date BETWEEN j.trip_date - 28 AND j.trip_date),
grid AS (
  SELECT z.trip_date, z.Borough, z.Zone, k, coalesce(d.trip_count, 0) AS n
  FROM zones z CROSS JOIN range(29) r(k)
  LEFT JOIN daily d ON d.trip_date = z.trip_date - CAST(k AS INTEGER) AND d.Borough IS NOT DISTINCT FROM z.Borough AND d.Zone IS NOT DISTINCT FROM z.Zone),
b AS (
  SELECT *, quantile_disc(CASE WHEN k > 0 THEN n END, 0.5) OVER (PARTITION BY trip_date, Borough, Zone) AS baseline FROM grid),
s AS (
  SELECT trip_date, Borough, Zone, max(n) FILTER (WHERE k = 0) AS trip_count, any_value(baseline) AS baseline,
         quantile_disc(abs(n - baseline), 0.5) FILTER (WHERE k > 0) AS spread
  FROM b GROUP BY 1, 2, 3)
SELECT * FROM s WHERE abs(trip_count - baseline) > 5 * greatest(spread, 1)
