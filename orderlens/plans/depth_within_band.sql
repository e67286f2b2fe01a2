-- Volume within five percent of the best ask and bid of two-sided listings.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE region_id IS NOT NULL AND system_id IS NOT NULL AND type_id IS NOT NULL AND price IS NOT NULL AND bid IN (0, 1)
),
best AS (
  SELECT type_id, region_id, system_id,
         min(price) FILTER (WHERE bid = 0) AS best_ask, max(price) FILTER (WHERE bid = 1) AS best_bid
  FROM d GROUP BY ALL
  HAVING count(*) FILTER (WHERE bid = 0) > 0 AND count(*) FILTER (WHERE bid = 1) > 0
)
SELECT b.type_id, b.region_id, b.system_id, b.best_ask, b.best_bid,
  CAST(coalesce(sum(CASE WHEN d.bid = 0 AND d.price <= b.best_ask * 1.05 THEN d.volume END), 0) AS BIGINT) AS sell_depth,
  CAST(coalesce(sum(CASE WHEN d.bid = 1 AND d.price >= b.best_bid * 0.95 THEN d.volume END), 0) AS BIGINT) AS buy_depth
FROM best b JOIN d USING (type_id, region_id, system_id)
GROUP BY b.type_id, b.region_id, b.system_id, b.best_ask, b.best_bid
