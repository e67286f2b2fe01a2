-- Per system: rows staged, distinct contents kept, rows removed.
WITH g AS (
  SELECT system_id, count(*) AS n
  FROM book_orders
  GROUP BY region_id, system_id, station_id, type_id, bid, price, volume
)
SELECT system_id,
       CAST(sum(n) AS BIGINT) AS rows_in,
       CAST(CASE WHEN system_id IS NULL THEN 0 ELSE count(*) END AS BIGINT) AS rows_kept,
       CAST(sum(n) - CASE WHEN system_id IS NULL THEN 0 ELSE count(*) END AS BIGINT) AS rows_removed
FROM g GROUP BY system_id
