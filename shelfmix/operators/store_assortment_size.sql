-- Distinct products per store, those in the catalog, and coverage of current catalog ids.
WITH d AS (
  SELECT DISTINCT store_id, product_id FROM unit_sales
  WHERE store_id IS NOT NULL AND units >= 0
),
cur AS (SELECT count(DISTINCT product_id) AS n FROM product_catalog WHERE superseded_by IS NULL)
SELECT store_id, count(product_id) AS n_products,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM product_catalog)) AS n_catalog,
       CAST(count(*) FILTER (WHERE product_id IN (SELECT product_id FROM product_catalog)) AS DOUBLE)
         / nullif(CAST((SELECT n FROM cur) AS DOUBLE), 0) AS coverage
FROM d GROUP BY 1
