-- Share of each store's valid units sold in each UTC hour.
WITH g AS (
  SELECT store_id, CAST(hour(timezone('UTC', sold_at)) AS INTEGER) AS hour, CAST(sum(units) AS BIGINT) AS units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 AND sold_at IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, hour, units,
       CAST(units AS DOUBLE) / nullif(CAST(sum(units) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS share
FROM g
