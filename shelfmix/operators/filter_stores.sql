-- Transactions of the stores the dashboards compare, on either side of a pair.
SELECT * FROM unit_sales WHERE store_id IN (SELECT store_a FROM store_pairs UNION SELECT store_b FROM store_pairs WHERE store_b IS NOT NULL)
