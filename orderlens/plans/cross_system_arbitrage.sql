-- Buy at the cheapest sell in one system, sell to the best buy in another.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE region_id IS NOT NULL AND system_id IS NOT NULL AND type_id IS NOT NULL AND price IS NOT NULL
),
asks AS (
  SELECT type_id, region_id, system_id AS from_system, price AS ask FROM (
    SELECT *, row_number() OVER (PARTITION BY type_id, region_id ORDER BY price, system_id) AS rn
    FROM d WHERE bid = 0) WHERE rn = 1
),
bids AS (
  SELECT a.type_id, a.region_id, a.from_system, a.ask, d.system_id AS to_system, d.price AS bid,
         row_number() OVER (PARTITION BY a.type_id, a.region_id ORDER BY d.price DESC, d.system_id) AS rn
  FROM asks a JOIN d ON d.type_id = a.type_id AND d.region_id = a.region_id
  WHERE d.bid = 1 AND d.system_id <> a.from_system
)
SELECT type_id, region_id, from_system, ask, to_system, bid, CAST(bid - ask AS DECIMAL(19,2)) AS unit_profit
FROM bids WHERE rn = 1 AND bid - ask > 0
