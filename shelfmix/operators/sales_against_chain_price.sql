-- For each sale, the best candidate among all earlier sales of other stores.
WITH sales AS (
    SELECT row_number() OVER () AS n, store_id, product_id, sold_at, units, price
    FROM unit_sales
    WHERE units > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND sold_at IS NOT NULL
), references_ AS (
    SELECT s.n, max({'at': o.sold_at, 'price': o.price, 'store': -o.store_id}) AS found
    FROM sales s JOIN sales o ON o.product_id = s.product_id AND o.store_id <> s.store_id AND o.sold_at < s.sold_at
    GROUP BY s.n
)
SELECT store_id, product_id, sold_at, units, price, found.price AS chain_price, -found.store AS chain_store_id,
       found.at AS chain_sold_at, price - found.price AS price_diff
FROM sales LEFT JOIN references_ USING (n)
