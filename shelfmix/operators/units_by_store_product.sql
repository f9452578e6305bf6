-- Valid units per store and product id.
SELECT store_id, product_id, CAST(sum(units) AS BIGINT) AS product_units
FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
