-- Summary rolled up to item type and region.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE type_id IS NOT NULL AND region_id IS NOT NULL AND system_id IS NOT NULL AND bid IN (0, 1)
),
a AS (
  SELECT type_id, region_id,
    sum(CASE WHEN bid = 1 THEN price * volume END) AS bn, sum(CASE WHEN bid = 1 THEN volume END) AS bv,
    min(CASE WHEN bid = 1 THEN price END) AS bmin, max(CASE WHEN bid = 1 THEN price END) AS bmax,
    count(*) FILTER (WHERE bid = 1) AS brows,
    sum(CASE WHEN bid = 0 THEN price * volume END) AS sn, sum(CASE WHEN bid = 0 THEN volume END) AS sv,
    min(CASE WHEN bid = 0 THEN price END) AS smin, max(CASE WHEN bid = 0 THEN price END) AS smax,
    count(*) FILTER (WHERE bid = 0) AS srows,
    count(DISTINCT system_id) AS systems
  FROM d GROUP BY type_id, region_id
)
SELECT type_id, region_id,
  CAST(bn AS DOUBLE) / CAST(nullif(bv, 0) AS DOUBLE) AS avg_buy, CAST(bmin AS DOUBLE) AS min_buy, CAST(bmax AS DOUBLE) AS max_buy,
  CAST(sn AS DOUBLE) / CAST(nullif(sv, 0) AS DOUBLE) AS avg_sell, CAST(smin AS DOUBLE) AS min_sell, CAST(smax AS DOUBLE) AS max_sell,
  CAST(bv AS BIGINT) AS buy_volume, CAST(sv AS BIGINT) AS sell_volume, CAST(systems AS BIGINT) AS systems
FROM a WHERE brows > 0 AND srows > 0
