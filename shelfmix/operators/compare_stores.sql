-- Rounded name shares of both stores of each requested pair, 0.0 where the store lacks the name.
WITH g AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, sum(units) AS u
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
),
s AS (
  SELECT store_id, product_name,
         round_even(CAST(u AS DOUBLE) / nullif(CAST(sum(u) OVER (PARTITION BY store_id) AS DOUBLE), 0) * 100, 0) / 100 AS share
  FROM g
),
p AS (SELECT pair_id, store_a, store_b FROM store_pairs WHERE store_a IS NOT NULL AND store_b IS NOT NULL),
sides AS (
  SELECT p.pair_id, p.store_a, p.store_b, s.product_name, s.share AS share_a, NULL::DOUBLE AS share_b, 'a' AS side
  FROM p JOIN s ON s.store_id = p.store_a
  UNION ALL
  SELECT p.pair_id, p.store_a, p.store_b, s.product_name, NULL::DOUBLE, s.share, 'b'
  FROM p JOIN s ON s.store_id = p.store_b
),
m AS (
  SELECT pair_id, store_a, store_b, product_name,
         CASE WHEN bool_or(side = 'a') THEN max(share_a) ELSE 0.0 END AS share_a,
         CASE WHEN bool_or(side = 'b') THEN max(share_b) ELSE 0.0 END AS share_b
  FROM sides GROUP BY 1, 2, 3, 4
)
SELECT pair_id, store_a, store_b, product_name, share_a, share_b,
       round_even((share_a - share_b) * 100, 0) / 100 AS diff
FROM m
