-- Duplicate removal with prices rounded to 32-bit floats first.
SELECT max(id) AS id, region_id, system_id, station_id, type_id, bid, CAST(price AS FLOAT) AS price, volume
FROM book_orders
WHERE system_id IS NOT NULL
GROUP BY region_id, system_id, station_id, type_id, bid, CAST(price AS FLOAT), volume
