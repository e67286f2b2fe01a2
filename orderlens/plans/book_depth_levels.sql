-- Price levels per listing side with cumulative volume from the best price.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE region_id IS NOT NULL AND system_id IS NOT NULL AND type_id IS NOT NULL AND price IS NOT NULL AND bid IN (0, 1)
),
l AS (
  SELECT type_id, region_id, system_id, CASE WHEN bid = 0 THEN 'sell' ELSE 'buy' END AS side, price,
         count(*) AS orders, coalesce(sum(volume), 0) AS volume
  FROM d GROUP BY ALL
)
SELECT type_id, region_id, system_id, side, price,
  CAST(row_number() OVER w AS INTEGER) AS level,
  CAST(orders AS BIGINT) AS orders, CAST(volume AS BIGINT) AS volume,
  CAST(sum(volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_volume
FROM l
WINDOW w AS (PARTITION BY type_id, region_id, system_id, side
             ORDER BY CASE WHEN side = 'sell' THEN price ELSE -price END)
