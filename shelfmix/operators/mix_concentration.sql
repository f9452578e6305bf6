-- Number of names, Herfindahl index, entropy and top-five share of each store's mix.
WITH g AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, sum(units) AS u
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
),
s AS (SELECT *, sum(u) OVER (PARTITION BY store_id) AS total FROM g),
p AS (
  SELECT store_id, total, CAST(u AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS p,
         row_number() OVER (PARTITION BY store_id ORDER BY CAST(u AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) DESC NULLS LAST) AS rk
  FROM s
)
SELECT store_id, count(*) AS n_names,
       CASE WHEN max(total) > 0 THEN sum(p * p) END AS hhi,
       CASE WHEN max(total) > 0 THEN -sum(CASE WHEN p > 0 THEN p * ln(p) ELSE 0.0 END) END AS entropy,
       CASE WHEN max(total) > 0 THEN sum(CASE WHEN rk <= 5 THEN p ELSE 0.0 END) END AS top5_share
FROM p GROUP BY 1
