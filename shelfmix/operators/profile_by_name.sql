-- Shares by cleaned name, merging ids, for every store.
WITH g AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name,
         CAST(sum(units) AS BIGINT) AS name_units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
)
SELECT store_id, product_name, name_units,
       round_even(CAST(name_units AS DOUBLE) / nullif(CAST(sum(name_units) OVER (PARTITION BY store_id) AS DOUBLE), 0) * 100, 0) / 100
         AS sales_profile
FROM g
