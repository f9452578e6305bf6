-- Name shares in the first and second half of 2026 and their change.
WITH t AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, units,
         CASE WHEN timezone('UTC', sold_at) >= TIMESTAMP '2026-01-01' AND timezone('UTC', sold_at) < TIMESTAMP '2026-07-01' THEN 'a'
              WHEN timezone('UTC', sold_at) >= TIMESTAMP '2026-07-01' AND timezone('UTC', sold_at) < TIMESTAMP '2027-01-01' THEN 'b' END AS period
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0
),
g AS (SELECT store_id, period, product_name, sum(units) AS u FROM t WHERE period IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, sum(u) OVER (PARTITION BY store_id, period) AS total FROM g),
ok AS (
  SELECT store_id FROM s GROUP BY 1
  HAVING max(total) FILTER (WHERE period = 'a') > 0 AND max(total) FILTER (WHERE period = 'b') > 0
),
r AS (
  SELECT s.store_id, s.product_name,
         coalesce(max(CAST(u AS DOUBLE) / total) FILTER (WHERE period = 'a'), 0.0) AS share_a,
         coalesce(max(CAST(u AS DOUBLE) / total) FILTER (WHERE period = 'b'), 0.0) AS share_b
  FROM s JOIN ok ON ok.store_id = s.store_id GROUP BY 1, 2
)
SELECT store_id, product_name, share_a, share_b, share_b - share_a AS drift FROM r
