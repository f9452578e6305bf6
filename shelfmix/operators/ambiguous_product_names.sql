-- Cleaned names carried by two or more product ids within a store.
WITH d AS (
  SELECT DISTINCT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, product_id
  FROM unit_sales
  WHERE store_id IS NOT NULL AND units >= 0 AND product_name IS NOT NULL AND product_id IS NOT NULL
)
SELECT store_id, product_name, list_sort(list(product_id)) AS product_ids, count(*) AS n_ids
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
