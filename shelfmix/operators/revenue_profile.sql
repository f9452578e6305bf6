-- Each product's share of its store's takings (units * price), labelled by cleaned name.
WITH valid AS (
  SELECT store_id, product_id, units * price AS revenue,
         regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 AND price IS NOT NULL
),
lookup AS (SELECT DISTINCT store_id, product_id, product_name FROM valid),
pp AS (SELECT store_id, product_id, sum(revenue) AS revenue FROM valid GROUP BY 1, 2),
ps AS (SELECT store_id, sum(revenue) AS total FROM valid GROUP BY 1)
SELECT l.store_id, l.product_name, pp.revenue, pp.revenue / nullif(ps.total, 0) AS revenue_share
FROM lookup l
JOIN pp ON pp.store_id = l.store_id AND pp.product_id IS NOT DISTINCT FROM l.product_id
JOIN ps ON ps.store_id = l.store_id
