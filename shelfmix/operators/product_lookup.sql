-- Distinct (store, product id, cleaned name) of the valid rows.
SELECT DISTINCT store_id, product_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
