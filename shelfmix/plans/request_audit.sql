-- Per request: token counts, known and unknown store ids, and whether the run is accepted.
WITH tok AS (SELECT request_id, unnest(tokens) AS t FROM store_requests),
ids AS (
  SELECT DISTINCT request_id, TRY_CAST(t AS BIGINT) AS store_id FROM tok
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
stores AS (SELECT DISTINCT store_id FROM unit_sales WHERE store_id IS NOT NULL),
k AS (
  SELECT i.request_id,
         list_sort(list(i.store_id) FILTER (WHERE s.store_id IS NOT NULL)) AS known_ids,
         list_sort(list(i.store_id) FILTER (WHERE s.store_id IS NULL)) AS unknown_ids
  FROM ids i LEFT JOIN stores s ON s.store_id = i.store_id GROUP BY 1
),
r AS (
  SELECT request_id, CAST(len(tokens) AS INTEGER) AS n_tokens,
         CAST(len(list_filter(tokens, lambda x: NOT coalesce(regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) AS INTEGER) AS n_invalid
  FROM store_requests
),
audit AS (
  SELECT r.request_id, r.n_tokens, r.n_invalid,
         coalesce(k.known_ids, CAST([] AS BIGINT[])) AS known_ids,
         coalesce(k.unknown_ids, CAST([] AS BIGINT[])) AS unknown_ids,
         r.n_tokens > 0 AND r.n_invalid = 0 AND len(coalesce(k.known_ids, CAST([] AS BIGINT[]))) > 0 AS accepted
  FROM r LEFT JOIN k ON k.request_id = r.request_id
)
SELECT * FROM audit
