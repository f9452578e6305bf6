-- Rows repeated exactly in all six columns, with their number of copies.
SELECT store_id, product_id, product_name, units, price, sold_at, count(*) AS copies
FROM unit_sales GROUP BY ALL HAVING count(*) > 1
