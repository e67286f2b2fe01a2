-- Per region: order counts and value per side.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE region_id IS NOT NULL AND bid IN (0, 1)
)
SELECT region_id,
  CAST(count(*) FILTER (WHERE bid = 0) AS BIGINT) AS sell_orders,
  CAST(count(*) FILTER (WHERE bid = 1) AS BIGINT) AS buy_orders,
  CAST(coalesce(sum(CASE WHEN bid = 0 THEN price * volume END), 0) AS DECIMAL(38,2)) AS sell_value,
  CAST(coalesce(sum(CASE WHEN bid = 1 THEN price * volume END), 0) AS DECIMAL(38,2)) AS buy_value
FROM d GROUP BY region_id
