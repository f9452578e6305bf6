-- Each valid store id requested in the log and whether it occurs in the transactions.
WITH ids AS (
  SELECT DISTINCT TRY_CAST(t AS BIGINT) AS store_id
  FROM (SELECT unnest(tokens) AS t FROM store_requests)
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT store_id, store_id IN (SELECT store_id FROM unit_sales WHERE store_id IS NOT NULL) AS is_known FROM ids
