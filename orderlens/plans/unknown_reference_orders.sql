-- Staged orders failing a catalogue check, with the first failing check.
SELECT id, system_id, type_id, problem FROM (
  SELECT b.id, b.system_id, b.type_id,
    CASE WHEN b.system_id IS NULL OR s.solarSystemID IS NULL THEN 'unknown_system'
         WHEN b.region_id IS NULL OR (s.regionID IS NOT NULL AND s.regionID <> b.region_id) THEN 'region_mismatch'
         WHEN b.type_id IS NULL OR t.typeID IS NULL THEN 'unknown_type'
         WHEN t.trade_group IS NULL THEN 'unmarketable_type' END AS problem
  FROM book_orders b
  LEFT JOIN system_catalogue s ON s.solarSystemID = b.system_id
  LEFT JOIN type_catalogue AS t(typeID, typeName, trade_group) ON t.typeID = b.type_id
) WHERE problem IS NOT NULL
