-- The five best-selling cleaned names of each store (null names rank nowhere but count in the total).
WITH g AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, CAST(sum(units) AS BIGINT) AS name_units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
),
s AS (
  SELECT *, CAST(name_units AS DOUBLE) / nullif(CAST(sum(name_units) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS share
  FROM g
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY name_units DESC, product_name) AS rank
  FROM s WHERE product_name IS NOT NULL
)
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_name, name_units, share FROM r WHERE rank <= 5
