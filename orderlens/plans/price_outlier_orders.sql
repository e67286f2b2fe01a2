-- Orders priced more than ten times away from their type's weighted median.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE type_id IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND volume <> 0 AND bid IN (0, 1)
),
l AS (SELECT type_id, bid, price, sum(volume) AS w FROM d GROUP BY ALL),
c AS (
  SELECT *, sum(w) OVER (PARTITION BY type_id, bid ORDER BY price) AS cum,
            sum(w) OVER (PARTITION BY type_id, bid) AS total FROM l
),
m AS (SELECT type_id, bid, min(price) AS median FROM c WHERE 2 * cum >= total GROUP BY ALL),
o AS (
  SELECT max(id) AS id, region_id, system_id, station_id, type_id, bid, price, volume
  FROM book_orders GROUP BY region_id, system_id, station_id, type_id, bid, price, volume
)
SELECT o.id, o.type_id, o.system_id, CASE WHEN o.bid = 0 THEN 'sell' ELSE 'buy' END AS side, o.price,
       CAST(o.price AS DOUBLE) / CAST(m.median AS DOUBLE) AS ratio
FROM o JOIN m ON m.type_id = o.type_id AND m.bid = o.bid
WHERE o.type_id IS NOT NULL AND o.price IS NOT NULL
  AND ((o.bid = 0 AND o.price > 10 * m.median) OR (o.bid = 1 AND o.price * 10 < m.median))
