-- Each store's share of valid units by catalog category.
WITH c AS (SELECT product_id, any_value(category) AS category FROM product_catalog GROUP BY 1),
g AS (
  SELECT s.store_id, c.category, CAST(sum(s.units) AS BIGINT) AS units
  FROM unit_sales s LEFT JOIN c ON c.product_id = s.product_id
  WHERE s.store_id IS NOT NULL AND s.units >= 0
  GROUP BY 1, 2
)
SELECT store_id, category, units,
       CAST(units AS DOUBLE) / nullif(CAST(sum(units) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS share
FROM g
