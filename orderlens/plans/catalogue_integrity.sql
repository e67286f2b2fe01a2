-- Catalogue rows with a null or unknown region, or a name too long for its column.
SELECT 'systems' AS dim, solarSystemID AS id, 'null_region' AS problem FROM system_catalogue WHERE regionID IS NULL
UNION ALL
SELECT 'systems', solarSystemID, 'unknown_region' FROM system_catalogue s
  WHERE regionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM region_catalogue r WHERE r.regionID = s.regionID)
UNION ALL
SELECT 'regions', regionID, 'name_too_long' FROM region_catalogue WHERE length(regionName) > 64
UNION ALL
SELECT 'systems', solarSystemID, 'name_too_long' FROM system_catalogue WHERE length(solarSystemName) > 64
UNION ALL
SELECT 'types', typeID, 'name_too_long' FROM type_catalogue WHERE length(typeName) > 128
