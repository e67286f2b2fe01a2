-- Per system, the ten item types with the largest value on sale.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE system_id IS NOT NULL AND type_id IS NOT NULL AND bid = 0
),
v AS (
  SELECT system_id, type_id, CAST(coalesce(sum(price * volume), 0) AS DECIMAL(38,2)) AS sell_value
  FROM d GROUP BY ALL
)
SELECT system_id, CAST(rank AS INTEGER) AS rank, type_id, sell_value FROM (
  SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY sell_value DESC, type_id) AS rank FROM v
) WHERE rank <= 10
