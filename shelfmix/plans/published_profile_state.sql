-- What the live and test channels hold after replaying the requests in time order.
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
),
acc AS (SELECT request_id, unnest(known_ids) AS store_id FROM audit WHERE accepted),
valid AS (
  SELECT store_id, product_id, units, regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name
  FROM unit_sales WHERE store_id IN (SELECT store_id FROM acc) AND units >= 0
),
lookup AS (SELECT DISTINCT store_id, product_id, product_name FROM valid),
pp AS (SELECT store_id, product_id, sum(units) AS pu FROM valid GROUP BY 1, 2),
ps AS (SELECT store_id, sum(units) AS su FROM valid GROUP BY 1),
prof AS (
  SELECT l.store_id, l.product_name,
         round_even(CAST(pp.pu AS DOUBLE) / nullif(CAST(ps.su AS DOUBLE), 0) * 100, 0) / 100 AS sales_profile
  FROM lookup l
  JOIN pp ON pp.store_id = l.store_id AND pp.product_id IS NOT DISTINCT FROM l.product_id
  JOIN ps ON ps.store_id = l.store_id
),
run AS (SELECT acc.request_id, prof.store_id, prof.product_name, prof.sales_profile FROM acc JOIN prof ON prof.store_id = acc.store_id),
w AS (
  SELECT DISTINCT run.request_id, q.requested_at, CASE WHEN q.is_test THEN 'test' ELSE 'live' END AS channel
  FROM run JOIN store_requests q ON q.request_id = run.request_id
),
last AS (SELECT channel, arg_max(request_id, (requested_at, request_id)) AS request_id FROM w GROUP BY 1)
SELECT last.channel, run.request_id, run.store_id, run.product_name, run.sales_profile
FROM last JOIN run ON run.request_id = last.request_id
