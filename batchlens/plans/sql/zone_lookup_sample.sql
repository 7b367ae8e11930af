-- The first ten zone rows by id.
SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup
ORDER BY LocationID, Borough NULLS FIRST, Zone NULLS FIRST, service_zone NULLS FIRST LIMIT 10
