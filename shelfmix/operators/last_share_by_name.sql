-- One rounded share per (store, name key): the highest product id wins; a null name is 'None'.
WITH valid AS (
  SELECT store_id, product_id, units,
         regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
),
lookup AS (SELECT DISTINCT store_id, product_id, product_name FROM valid),
pp AS (SELECT store_id, product_id, sum(units) AS pu FROM valid GROUP BY 1, 2),
ps AS (SELECT store_id, sum(units) AS su FROM valid GROUP BY 1),
prof AS (
  SELECT l.store_id, l.product_id, coalesce(l.product_name, 'None') AS name_key,
         round_even(CAST(pp.pu AS DOUBLE) / nullif(CAST(ps.su AS DOUBLE), 0) * 100, 0) / 100 AS sales_profile
  FROM lookup l
  JOIN pp ON pp.store_id = l.store_id AND pp.product_id IS NOT DISTINCT FROM l.product_id
  JOIN ps ON ps.store_id = l.store_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, name_key ORDER BY product_id DESC NULLS LAST) AS rn FROM prof)
SELECT store_id, name_key AS product_name, sales_profile FROM r WHERE rn = 1
