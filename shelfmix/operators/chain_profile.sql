-- One profile for the whole chain, stores pooled, by cleaned name.
WITH g AS (
  SELECT regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, CAST(sum(units) AS BIGINT) AS units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 GROUP BY 1
)
SELECT product_name, units,
       round_even(CAST(units AS DOUBLE) / nullif(CAST(sum(units) OVER () AS DOUBLE), 0) * 100, 0) / 100 AS sales_profile
FROM g
