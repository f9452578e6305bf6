-- L1 distance between each store's cleaned-name shares and the chain's.
WITH v AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
),
g AS (SELECT store_id, product_name, sum(units) AS u FROM v GROUP BY 1, 2),
s AS (SELECT *, sum(u) OVER (PARTITION BY store_id) AS total FROM g),
c AS (
  SELECT product_name, CAST(sum(units) AS DOUBLE) / nullif(CAST((SELECT sum(units) FROM v) AS DOUBLE), 0) AS chain_share
  FROM v GROUP BY 1
),
stores AS (SELECT DISTINCT store_id FROM s WHERE total > 0),
grid AS (SELECT st.store_id, c.product_name, c.chain_share FROM stores st, c),
filled AS (
  SELECT grid.store_id, grid.chain_share,
         coalesce(CAST(s.u AS DOUBLE) / CAST(s.total AS DOUBLE), 0.0) AS share, s.u IS NOT NULL AS present
  FROM grid LEFT JOIN s ON s.store_id = grid.store_id AND s.product_name IS NOT DISTINCT FROM grid.product_name
)
SELECT store_id, sum(abs(share - chain_share)) AS l1_distance, count(*) FILTER (WHERE present) AS n_names
FROM filled GROUP BY 1
