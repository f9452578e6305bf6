-- Profile by final catalog product: relaunch chains followed to their end, a cycle to its smallest id.
WITH RECURSIVE nodes AS (SELECT DISTINCT product_id, superseded_by FROM product_catalog),
step1(src, dst) AS (
  SELECT product_id, superseded_by FROM nodes WHERE superseded_by IS NOT NULL
  UNION
  SELECT s.src, n.superseded_by FROM step1 s JOIN nodes n ON n.product_id = s.dst WHERE n.superseded_by IS NOT NULL
),
reach AS (SELECT src, dst FROM step1 UNION SELECT product_id, product_id FROM nodes),
terminal AS (
  SELECT r.src, r.dst FROM reach r LEFT JOIN nodes n ON n.product_id = r.dst
  WHERE n.product_id IS NULL OR n.superseded_by IS NULL
),
on_cycle AS (SELECT src AS node FROM step1 WHERE src = dst),
final AS (
  SELECT x.product_id,
         coalesce((SELECT min(t.dst) FROM terminal t WHERE t.src = x.product_id),
                  (SELECT min(r.dst) FROM reach r JOIN on_cycle c ON c.node = r.dst WHERE r.src = x.product_id)) AS final_id
  FROM nodes x
),
per_product AS (
  SELECT store_id, product_id, sum(units) AS units, min(product_name) AS raw_name
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
),
linked AS (
  SELECT p.store_id, CASE WHEN p.product_id IS NULL THEN NULL ELSE coalesce(f.final_id, p.product_id) END AS final_id,
         p.units, p.raw_name
  FROM per_product p LEFT JOIN final f ON f.product_id = p.product_id
),
g AS (SELECT store_id, final_id, CAST(sum(units) AS BIGINT) AS units, min(raw_name) AS raw_name FROM linked GROUP BY 1, 2)
SELECT g.store_id, g.final_id AS product_id,
       coalesce(c.product_name, regexp_replace(g.raw_name, '[^a-zA-Z0-9 ]+', ' ', 'g')) AS product_name,
       g.units,
       round_even(CAST(g.units AS DOUBLE) / nullif(CAST(sum(g.units) OVER (PARTITION BY g.store_id) AS DOUBLE), 0) * 100, 0) / 100
         AS sales_profile
FROM g LEFT JOIN (SELECT DISTINCT product_id, product_name FROM product_catalog) c ON c.product_id = g.final_id
