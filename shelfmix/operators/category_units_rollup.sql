-- Valid units by store and category, per store, and for the chain.
WITH c AS (SELECT product_id, any_value(category) AS category FROM product_catalog GROUP BY 1),
v AS (
  SELECT s.store_id, c.category, s.units
  FROM unit_sales s LEFT JOIN c ON c.product_id = s.product_id
  WHERE s.store_id IS NOT NULL AND s.units >= 0
)
SELECT 'store_category' AS level, store_id, category, CAST(sum(units) AS BIGINT) AS units FROM v GROUP BY 2, 3
UNION ALL
SELECT 'store', store_id, NULL, CAST(sum(units) AS BIGINT) FROM v GROUP BY 2
UNION ALL
SELECT 'chain', NULL, NULL, CAST(sum(units) AS BIGINT) FROM v
