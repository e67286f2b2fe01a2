-- Per listing with sellers and buyers: weighted price, price range and volume of each side,
-- equal orders counted once.
SELECT type_id, region_id, system_id,
       CAST(sum(price * volume) FILTER (WHERE bid = 1) AS DOUBLE) / nullif(sum(volume) FILTER (WHERE bid = 1), 0) AS avg_buy,
       CAST(min(price) FILTER (WHERE bid = 1) AS DOUBLE) AS min_buy,
       CAST(max(price) FILTER (WHERE bid = 1) AS DOUBLE) AS max_buy,
       CAST(sum(price * volume) FILTER (WHERE bid = 0) AS DOUBLE) / nullif(sum(volume) FILTER (WHERE bid = 0), 0) AS avg_sell,
       CAST(min(price) FILTER (WHERE bid = 0) AS DOUBLE) AS min_sell,
       CAST(max(price) FILTER (WHERE bid = 0) AS DOUBLE) AS max_sell,
       CAST(sum(volume) FILTER (WHERE bid = 1) AS BIGINT) AS buy_volume,
       CAST(sum(volume) FILTER (WHERE bid = 0) AS BIGINT) AS sell_volume
FROM (SELECT DISTINCT region_id, system_id, station_id, type_id, bid, price, volume FROM book_orders)
WHERE type_id IS NOT NULL AND region_id IS NOT NULL AND system_id IS NOT NULL
GROUP BY type_id, region_id, system_id
HAVING count(*) FILTER (WHERE bid = 1) > 0 AND count(*) FILTER (WHERE bid = 0) > 0
