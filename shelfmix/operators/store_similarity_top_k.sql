-- For each store, the five other stores with the most similar name-share vectors (cosine).
WITH g AS (
  SELECT store_id, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, sum(units) AS u
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1, 2
),
s AS (SELECT *, sum(u) OVER (PARTITION BY store_id) AS total FROM g),
stores AS (SELECT DISTINCT store_id FROM s WHERE total > 0),
v AS (SELECT store_id, product_name, CAST(u AS DOUBLE) / CAST(total AS DOUBLE) AS x FROM s WHERE total > 0 AND product_name IS NOT NULL),
norms AS (SELECT st.store_id, coalesce(sqrt(sum(v.x * v.x)), 0.0) AS nrm FROM stores st LEFT JOIN v ON v.store_id = st.store_id GROUP BY 1),
dots AS (SELECT a.store_id AS s, b.store_id AS o, sum(a.x * b.x) AS dot FROM v a JOIN v b ON a.product_name = b.product_name AND a.store_id <> b.store_id GROUP BY 1, 2),
pairs AS (
  SELECT a.store_id, b.store_id AS other_store_id,
         CASE WHEN na.nrm > 0 AND nb.nrm > 0 THEN coalesce(d.dot, 0.0) / (na.nrm * nb.nrm) ELSE 0.0 END AS similarity
  FROM stores a JOIN stores b ON a.store_id <> b.store_id
  JOIN norms na ON na.store_id = a.store_id JOIN norms nb ON nb.store_id = b.store_id
  LEFT JOIN dots d ON d.s = a.store_id AND d.o = b.store_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY similarity DESC, other_store_id) AS rank FROM pairs)
SELECT store_id, CAST(rank AS INTEGER) AS rank, other_store_id, similarity FROM r WHERE rank <= 5
