-- Transactions with units >= 0.
SELECT * FROM unit_sales WHERE units >= 0
