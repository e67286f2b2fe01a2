-- Per region, the ten two-sided listings with the largest highest-buy minus lowest-sell gap.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE region_id IS NOT NULL AND system_id IS NOT NULL AND type_id IS NOT NULL AND bid IN (0, 1)
),
m AS (
  SELECT type_id, region_id, system_id,
         max(price) FILTER (WHERE bid = 1) AS max_buy, min(price) FILTER (WHERE bid = 0) AS min_sell
  FROM d GROUP BY ALL
  HAVING count(*) FILTER (WHERE bid = 0) > 0 AND count(*) FILTER (WHERE bid = 1) > 0
),
r AS (
  SELECT *, CAST(max_buy - min_sell AS DECIMAL(19,2)) AS margin FROM m
  WHERE max_buy IS NOT NULL AND min_sell IS NOT NULL
)
SELECT region_id, CAST(rank AS INTEGER) AS rank, type_id, system_id, max_buy, min_sell, margin FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY margin DESC, type_id, system_id) AS rank FROM r
) WHERE rank <= 10
