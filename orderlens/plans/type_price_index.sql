-- One price line per item type over all listings.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE type_id IS NOT NULL AND bid IN (0, 1)
)
SELECT type_id,
  CAST(sum(CASE WHEN bid = 0 THEN price * volume END) AS DOUBLE)
    / CAST(nullif(sum(CASE WHEN bid = 0 THEN volume END), 0) AS DOUBLE) AS avg_sell,
  CAST(min(CASE WHEN bid = 0 THEN price END) AS DOUBLE) AS min_sell,
  CAST(sum(CASE WHEN bid = 0 THEN volume END) AS BIGINT) AS sell_volume,
  CAST(count(DISTINCT CASE WHEN bid = 0 THEN system_id END) AS BIGINT) AS sell_systems,
  CAST(sum(CASE WHEN bid = 1 THEN price * volume END) AS DOUBLE)
    / CAST(nullif(sum(CASE WHEN bid = 1 THEN volume END), 0) AS DOUBLE) AS avg_buy,
  CAST(max(CASE WHEN bid = 1 THEN price END) AS DOUBLE) AS max_buy,
  CAST(sum(CASE WHEN bid = 1 THEN volume END) AS BIGINT) AS buy_volume,
  CAST(count(DISTINCT CASE WHEN bid = 1 THEN system_id END) AS BIGINT) AS buy_systems
FROM d GROUP BY type_id
