-- Catalogue rows rendered as seed statements; names escaped (backslash doubled, then quote escaped).
SELECT 'regions' AS dim, regionID AS id,
       'INSERT INTO regions VALUES(' || regionID || ',''' || replace(replace(regionName, '\', '\\'), '''', '\''') || ''')' AS line
FROM region_catalogue WHERE regionID IS NOT NULL AND regionName IS NOT NULL
UNION ALL
SELECT 'systems', solarSystemID,
       'INSERT INTO systems VALUES(' || solarSystemID || ',' || regionID || ',''' || replace(replace(solarSystemName, '\', '\\'), '''', '\''') || ''')'
FROM system_catalogue WHERE solarSystemID IS NOT NULL AND regionID IS NOT NULL AND solarSystemName IS NOT NULL
UNION ALL
SELECT 'types', typeID,
       'INSERT INTO types VALUES(' || typeID || ',''' || replace(replace(typeName, '\', '\\'), '''', '\''') || ''')'
FROM type_catalogue AS t(typeID, typeName, trade_group) WHERE trade_group IS NOT NULL AND typeID IS NOT NULL AND typeName IS NOT NULL
