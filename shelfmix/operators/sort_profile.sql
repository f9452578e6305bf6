-- The all-stores profile with each row's position in profile order within its store.
WITH valid AS (
  SELECT store_id, product_id, units, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
),
lookup AS (SELECT DISTINCT store_id, product_id, product_name FROM valid),
pp AS (SELECT store_id, product_id, sum(units) AS pu FROM valid GROUP BY 1, 2),
ps AS (SELECT store_id, sum(units) AS su FROM valid GROUP BY 1)
SELECT l.store_id, l.product_name,
       round_even(CAST(pp.pu AS DOUBLE) / nullif(CAST(ps.su AS DOUBLE), 0) * 100, 0) / 100 AS sales_profile,
       CAST(row_number() OVER (PARTITION BY l.store_id ORDER BY l.product_name NULLS LAST, l.product_id NULLS FIRST) AS INTEGER) AS position
FROM lookup l
JOIN pp ON pp.store_id = l.store_id AND pp.product_id IS NOT DISTINCT FROM l.product_id
JOIN ps ON ps.store_id = l.store_id
