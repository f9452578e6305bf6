-- Flagship profile with totals taken within each calendar month (UTC).
WITH valid AS (
  SELECT store_id, product_id, units,
         CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS month,
         regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 AND sold_at IS NOT NULL
),
lookup AS (SELECT DISTINCT store_id, month, product_id, product_name FROM valid),
pp AS (SELECT store_id, month, product_id, sum(units) AS pu FROM valid GROUP BY 1, 2, 3),
ps AS (SELECT store_id, month, sum(units) AS su FROM valid GROUP BY 1, 2)
SELECT l.store_id, l.month, l.product_name,
       round_even(CAST(pp.pu AS DOUBLE) / nullif(CAST(ps.su AS DOUBLE), 0) * 100, 0) / 100 AS sales_profile
FROM lookup l
JOIN pp ON pp.store_id = l.store_id AND pp.month = l.month AND pp.product_id IS NOT DISTINCT FROM l.product_id
JOIN ps ON ps.store_id = l.store_id AND ps.month = l.month
