-- Volume-weighted median sell and buy price per item type.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE type_id IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND volume <> 0 AND bid IN (0, 1)
),
l AS (SELECT type_id, bid, price, sum(volume) AS w FROM d GROUP BY ALL),
c AS (
  SELECT *, sum(w) OVER (PARTITION BY type_id, bid ORDER BY price) AS cum,
            sum(w) OVER (PARTITION BY type_id, bid) AS total FROM l
),
m AS (SELECT type_id, bid, min(price) AS median, any_value(total) AS total FROM c WHERE 2 * cum >= total GROUP BY ALL)
SELECT type_id,
  max(median) FILTER (WHERE bid = 0) AS median_sell,
  CAST(coalesce(max(total) FILTER (WHERE bid = 0), 0) AS BIGINT) AS sell_volume,
  max(median) FILTER (WHERE bid = 1) AS median_buy,
  CAST(coalesce(max(total) FILTER (WHERE bid = 1), 0) AS BIGINT) AS buy_volume
FROM m GROUP BY type_id
