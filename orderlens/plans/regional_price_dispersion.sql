-- Per item type and region: spread of the systems' cheapest sell prices.
WITH d AS (
  SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders
  WHERE region_id IS NOT NULL AND system_id IS NOT NULL AND type_id IS NOT NULL AND price IS NOT NULL AND bid = 0
),
a AS (SELECT type_id, region_id, system_id, min(price) AS best_ask FROM d GROUP BY ALL)
SELECT type_id, region_id, CAST(count(*) AS BIGINT) AS systems, min(best_ask) AS lowest_ask, max(best_ask) AS highest_ask,
       CAST(max(best_ask) - min(best_ask) AS DECIMAL(19,2)) AS ask_gap,
       CASE WHEN avg(CAST(best_ask AS DOUBLE)) <> 0
            THEN stddev_pop(CAST(best_ask AS DOUBLE)) / avg(CAST(best_ask AS DOUBLE)) END AS ask_cv
FROM a GROUP BY type_id, region_id
