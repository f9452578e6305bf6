-- First and last sale of each product in each store, rows with units > 0.
SELECT store_id, product_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at, count(*) AS n_rows
FROM unit_sales
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sold_at IS NOT NULL AND units > 0
GROUP BY 1, 2
