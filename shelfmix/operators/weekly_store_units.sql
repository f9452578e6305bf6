-- Weekly (ISO, Monday start, UTC) valid and negative units per store.
SELECT store_id, CAST(date_trunc('week', timezone('UTC', sold_at)) AS DATE) AS week,
       CAST(coalesce(sum(units) FILTER (WHERE units >= 0), 0) AS BIGINT) AS valid_units,
       CAST(coalesce(sum(units) FILTER (WHERE units < 0), 0) AS BIGINT) AS negative_units,
       count(*) AS n_rows,
       count(DISTINCT product_id) FILTER (WHERE units >= 0) AS n_products
FROM unit_sales WHERE store_id IS NOT NULL AND sold_at IS NOT NULL
GROUP BY 1, 2
