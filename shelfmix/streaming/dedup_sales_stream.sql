-- The deduplicated stream: each distinct transaction once.
SELECT DISTINCT store_id, product_id, product_name, units, price, sold_at FROM unit_sales
