-- Per item type, the three systems selling it cheapest, with the volume at that price.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE system_id IS NOT NULL AND type_id IS NOT NULL AND price IS NOT NULL AND bid = 0
),
best AS (SELECT type_id, system_id, min(price) AS best_ask FROM d GROUP BY ALL),
v AS (
  SELECT b.type_id, b.system_id, b.best_ask, CAST(coalesce(sum(d.volume), 0) AS BIGINT) AS volume_at_ask
  FROM best b JOIN d ON d.type_id = b.type_id AND d.system_id = b.system_id AND d.price = b.best_ask
  GROUP BY ALL
)
SELECT type_id, CAST(rank AS INTEGER) AS rank, system_id, best_ask, volume_at_ask FROM (
  SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY best_ask, system_id) AS rank FROM v
) WHERE rank <= 3
