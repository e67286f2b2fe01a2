-- Highest-id row per group of equal content; null systems dropped.
SELECT max(id) AS id, region_id, system_id, station_id, type_id, bid, price, volume
FROM book_orders
WHERE system_id IS NOT NULL
GROUP BY region_id, system_id, station_id, type_id, bid, price, volume
