WITH sales AS (
    SELECT store_id, product_id, price, sold_at, units,
           lag(price) OVER (PARTITION BY store_id, product_id ORDER BY sold_at, price) AS before
    FROM unit_sales
    WHERE units > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND sold_at IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN before = price THEN 0 ELSE 1 END) OVER (
        PARTITION BY store_id, product_id ORDER BY sold_at, price ROWS UNBOUNDED PRECEDING) AS period
    FROM sales
), periods AS (
    SELECT store_id, product_id, period, min(price) AS price, min(sold_at) AS valid_from, count(*) AS n_sales, sum(units) AS units
    FROM numbered GROUP BY ALL
)
SELECT store_id, product_id, CAST(period AS INTEGER) AS period, price, valid_from,
       lead(valid_from) OVER (PARTITION BY store_id, product_id ORDER BY period) AS valid_until, n_sales, CAST(units AS BIGINT) AS units
FROM periods
