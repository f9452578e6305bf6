-- Valid units per store.
SELECT store_id, CAST(sum(units) AS BIGINT) AS store_units
FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1
