-- Product ids sold but missing from the catalog, with reach and first and last sale.
SELECT s.product_id, count(*) AS n_rows, count(DISTINCT s.store_id) AS n_stores,
       min(s.sold_at) AS first_sold_at, max(s.sold_at) AS last_sold_at
FROM unit_sales s
WHERE s.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = s.product_id)
GROUP BY 1
