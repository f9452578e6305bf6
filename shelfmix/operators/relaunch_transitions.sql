-- Last sale of each relaunched product's old id and first sale of its new id, per store.
WITH pairs AS (SELECT product_id AS old_id, superseded_by AS new_id FROM product_catalog WHERE superseded_by IS NOT NULL),
spans AS (
  SELECT store_id, product_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
  FROM unit_sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sold_at IS NOT NULL AND units > 0
  GROUP BY 1, 2
),
sides AS (
  SELECT p.old_id, p.new_id, s.store_id, s.last_sold_at AS old_last, NULL::TIMESTAMPTZ AS new_first
  FROM pairs p JOIN spans s ON s.product_id = p.old_id
  UNION ALL
  SELECT p.old_id, p.new_id, s.store_id, NULL::TIMESTAMPTZ, s.first_sold_at
  FROM pairs p JOIN spans s ON s.product_id = p.new_id
),
m AS (SELECT old_id, new_id, store_id, max(old_last) AS old_last_sold_at, min(new_first) AS new_first_sold_at FROM sides GROUP BY 1, 2, 3)
SELECT *, coalesce(new_first_sold_at <= old_last_sold_at, false) AS overlap FROM m
