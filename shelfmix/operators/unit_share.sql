-- Unrounded share of each product id in its store.
WITH g AS (
  SELECT store_id, product_id, CAST(sum(units) AS BIGINT) AS product_units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
)
SELECT store_id, product_id, product_units,
       CAST(product_units AS DOUBLE) / nullif(CAST(sum(product_units) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS share
FROM g
