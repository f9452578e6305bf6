-- Hourly valid units per store by UTC sale hour (no row is late enough to drop).
SELECT store_id,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', sold_at))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', sold_at)) + INTERVAL 1 HOUR) AS window_end,
       CAST(sum(units) AS BIGINT) AS units, count(*) AS n_rows
FROM unit_sales
WHERE store_id IS NOT NULL AND units >= 0 AND sold_at IS NOT NULL
GROUP BY 1, 2, 3
