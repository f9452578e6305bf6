-- The lookup of every store in lookup order, with each row's position within its store.
WITH l AS (
  SELECT DISTINCT store_id, product_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
)
SELECT store_id, product_id, product_name,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY product_id NULLS FIRST, product_name NULLS LAST) AS INTEGER) AS position
FROM l
