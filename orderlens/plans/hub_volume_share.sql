-- Systems ranked by value on sale with their share of the whole trade.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE system_id IS NOT NULL AND bid IN (0, 1)
),
s AS (
  SELECT system_id, CAST(count(*) AS BIGINT) AS orders,
         CAST(coalesce(sum(CASE WHEN bid = 0 THEN price * volume END), 0) AS DECIMAL(38,2)) AS sell_value
  FROM d GROUP BY system_id
)
SELECT system_id, orders, sell_value,
  CAST(sell_value AS DOUBLE) / CAST(nullif(sum(sell_value) OVER (), 0) AS DOUBLE) AS share,
  CAST(row_number() OVER (ORDER BY sell_value DESC, system_id) AS INTEGER) AS rank
FROM s
