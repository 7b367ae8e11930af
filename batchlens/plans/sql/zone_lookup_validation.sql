-- Zone lookup issues per id.
WITH per_id AS (
  SELECT LocationID, count(*) AS rows,
    max(CASE WHEN Borough IS NULL OR regexp_matches(Borough, '^\s*$') OR Zone IS NULL OR regexp_matches(Zone, '^\s*$')
             THEN 1 ELSE 0 END) AS missing,
    max(CASE WHEN regexp_matches(Borough, '^\s|\s$') OR regexp_matches(Zone, '^\s|\s$') THEN 1 ELSE 0 END) AS padded
  FROM zone_lookup GROUP BY LocationID),
shared AS (
  SELECT DISTINCT a.LocationID FROM zone_lookup a JOIN zone_lookup b
    ON a.Borough = b.Borough AND a.Zone = b.Zone AND a.LocationID <> b.LocationID)
SELECT LocationID, 'repeated_id' AS issue, rows FROM per_id WHERE rows > 1
UNION ALL SELECT LocationID, 'missing_name', rows FROM per_id WHERE missing = 1
UNION ALL SELECT LocationID, 'padded_name', rows FROM per_id WHERE padded = 1
UNION ALL SELECT p.LocationID, 'shared_name', p.rows FROM per_id p JOIN shared s ON p.LocationID = s.LocationID
