-- All-stores profile through the lookup, product-total and store-total joins.
WITH valid AS (
  SELECT store_id, product_id, units,
         regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
),
lookup AS (SELECT DISTINCT store_id, product_id, product_name FROM valid),
per_product AS (SELECT store_id, product_id, sum(units) AS product_units FROM valid GROUP BY 1, 2),
per_store AS (SELECT store_id, sum(units) AS store_units FROM valid GROUP BY 1)
SELECT l.store_id, l.product_name,
       round_even(CAST(p.product_units AS DOUBLE) / nullif(CAST(s.store_units AS DOUBLE), 0) * 100, 0) / 100
         AS sales_profile
FROM lookup l
JOIN per_product p ON p.store_id = l.store_id AND p.product_id IS NOT DISTINCT FROM l.product_id
JOIN per_store s ON s.store_id = l.store_id
