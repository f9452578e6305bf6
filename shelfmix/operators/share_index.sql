-- Store share of each cleaned name against its chain-wide share.
WITH v AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
),
g AS (SELECT store_id, product_name, sum(units) AS u FROM v GROUP BY 1, 2),
s AS (SELECT *, sum(u) OVER (PARTITION BY store_id) AS total FROM g),
c AS (
  SELECT product_name, CAST(sum(units) AS DOUBLE) / nullif(CAST((SELECT sum(units) FROM v) AS DOUBLE), 0) AS chain_share
  FROM v GROUP BY 1
)
SELECT s.store_id, s.product_name, CAST(s.u AS DOUBLE) / CAST(s.total AS DOUBLE) AS store_share, c.chain_share,
       100 * (CAST(s.u AS DOUBLE) / CAST(s.total AS DOUBLE)) / nullif(c.chain_share, 0) AS share_index
FROM s JOIN c ON c.product_name IS NOT DISTINCT FROM s.product_name
WHERE s.total > 0
