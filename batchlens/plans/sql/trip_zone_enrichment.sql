-- Every raw trip with its pickup zone row(s), left lookup.
SELECT t.*, z.LocationID, z.Borough, z.Zone
FROM trip_records t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
