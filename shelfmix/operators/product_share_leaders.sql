-- For each cleaned name, the store where its share is highest (ties to the lowest store id).
WITH g AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, sum(units) AS u
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
),
s AS (SELECT *, sum(u) OVER (PARTITION BY store_id) AS total FROM g),
p AS (SELECT store_id, product_name, CAST(u AS DOUBLE) / CAST(total AS DOUBLE) AS share FROM s WHERE total > 0 AND product_name IS NOT NULL)
SELECT product_name, arg_max(store_id, (share, -store_id)) AS store_id, max(share) AS share,
       count(*) AS n_stores, avg(share) AS avg_share
FROM p GROUP BY 1
