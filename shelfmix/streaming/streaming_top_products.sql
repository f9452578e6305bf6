WITH valid AS (
    SELECT store_id, sold_at, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, units
    FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 AND sold_at IS NOT NULL
), newest AS (
    SELECT store_id, max(sold_at) AS as_of FROM valid GROUP BY store_id
), named AS (
    SELECT store_id, product_name, CAST(sum(units) AS BIGINT) AS units, as_of
    FROM valid JOIN newest USING (store_id)
    WHERE sold_at > as_of - INTERVAL 7 DAY AND product_name IS NOT NULL
    GROUP BY store_id, product_name, as_of HAVING sum(units) > 0
)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_name) AS INTEGER) AS rank, product_name, units, as_of
FROM named
QUALIFY rank <= 5
