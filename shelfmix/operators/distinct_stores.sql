-- Distinct non-null store ids of the transactions.
SELECT DISTINCT store_id FROM unit_sales WHERE store_id IS NOT NULL
